"""Read a folder of uploaded exports as they are: CSV files in any common encoding and delimiter, and workbooks.

Files are read and decoded on the executors, one file at a time.  The encoding follows from a file's bytes and
the delimiter from its header, so nobody has to state them.  A file that can't be read is listed with the
reason and never stops the others.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from xml.etree.ElementTree import ParseError
from xml.parsers.expat import ExpatError

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaframe.config import WORKBOOK_FORMATS
from slaframe.session import materialize
from slaframe.sources.workbooks import read_first_sheet

DELIMITERS = ";,\t"
MARK = "\ufeff"
RECORDS_AT_ONCE = 5000

PARSED = "file_name string, file_format string, uploaded_at timestamp, record_no int, cells array<string>, encoding string, delimiter string, error string"


@dataclass(frozen=True)
class Uploads:
    """What a folder of uploads holds.

    files:    file_name (path below the folder), file_format, encoding, delimiter, header, uploaded_at, error
    records:  file_name, record_no (from 1), cells (as read; empty where a cell is missing)
    """

    files: DataFrame
    records: DataFrame


def decode(content: bytes) -> tuple[str, str]:
    """Text and encoding: UTF-16 if a mark says so, UTF-8 if the bytes are valid, else Latin-1."""
    if content[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return content.decode("utf-16"), "utf-16"
    try:
        return content.decode("utf-8"), "utf-8"
    except UnicodeDecodeError:
        return content.decode("latin-1"), "latin-1"


def find_delimiter(text: str) -> str:
    """The delimiter that occurs most in the first record, or if it has none, in the whole text; quoted cells don't count."""
    bare = re.sub(r'"[^"]*"', "", text)
    first = re.match(r"[\r\n]*([^\r\n]*)", bare)[1]
    return max(DELIMITERS, key=lambda delimiter: (first.count(delimiter), bare.count(delimiter)))


def read_csv(content: bytes) -> tuple[Iterator[list[str]], str, str]:
    """Records of a CSV file, header first, with its encoding and delimiter.  Blank lines are no records."""
    text, encoding = decode(content)
    text = text.lstrip(MARK)
    delimiter = find_delimiter(text)
    csv.field_size_limit(max(len(text), 1))
    return (record for record in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter) if record), encoding, delimiter


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["file_name", "file_format", "uploaded_at", "record_no", "cells", "encoding", "delimiter", "error"]
    types = [pa.string(), pa.string(), pa.timestamp("us", "UTC"), pa.int32(), pa.list_(pa.string()), pa.string(), pa.string(), pa.string()]

    def batch_of(cells: list[list[str] | None], numbers: range, **of_file: object) -> pa.RecordBatch:
        """Records of one file; what they share is given once."""
        columns = {"record_no": pa.array(numbers, pa.int32()), "cells": pa.array(cells, types[4])}
        repeated = lambda name, kind: pa.repeat(pa.scalar(of_file.get(name), kind), len(cells))
        return pa.RecordBatch.from_arrays([columns[name] if name in columns else repeated(name, kind) for name, kind in zip(names, types, strict=True)], names)

    for batch in batches:
        for name, uploaded_at, content in zip(*(batch.column(i) for i in range(3)), strict=True):
            name, uploaded_at, content = name.as_py(), uploaded_at.as_py(), content.as_py()
            kind = name.rpartition(".")[2].lower()
            encoding = delimiter = header = failed = None
            rows: list[list[str]] = []
            try:
                if kind in WORKBOOK_FORMATS:
                    records = read_first_sheet(content)
                elif kind == "csv":
                    records, encoding, delimiter = read_csv(content)
                else:
                    raise ValueError("unsupported format")
                first = next(records, None)
                if first is None:
                    raise ValueError("no header")
                first[:1] = [first[0].lstrip(MARK)] if first else []
                rows = list(records)
                header = first
            except (ValueError, KeyError, IndexError, AttributeError, EOFError, csv.Error, zipfile.BadZipFile, ParseError, ExpatError) as error:
                failed = str(error) or type(error).__name__
            of_file = {"file_name": name, "file_format": kind, "uploaded_at": uploaded_at}
            yield batch_of([header], range(1), **of_file, encoding=encoding, delimiter=delimiter, error=failed)
            for start in range(0, len(rows), RECORDS_AT_ONCE):
                cells = rows[start : start + RECORDS_AT_ONCE]
                yield batch_of(cells, range(start + 1, start + 1 + len(cells)), **of_file)


def read_uploads(spark: SparkSession, folder: str) -> Uploads:
    """Read every file below ``folder`` that isn't empty.  Each is read once; a table keeps what was read for both results."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    below = F.substring_index("path", folder.rstrip("/").split("://")[-1] + "/", -1)
    parsed = materialize(found.select(below.alias("file_name"), "modificationTime", "content").mapInArrow(_parse, PARSED))
    files = parsed.where("record_no = 0").select("file_name", "file_format", "encoding", "delimiter", F.col("cells").alias("header"), F.col("uploaded_at").cast("timestamp_ntz").alias("uploaded_at"), "error")
    return Uploads(files, parsed.where("record_no > 0").select("file_name", "record_no", "cells"))


def fitted_records(uploads: Uploads) -> DataFrame:
    """Records with one cell for each header entry: ``file_name``, ``record_no``, ``header``, ``cells``.

    Missing and empty cells and those that say 'NA' are null; cells beyond the header are dropped.
    """
    headers = uploads.files.where("error is null").select("file_name", "header")
    joined = uploads.records.join(headers, "file_name")
    cell = lambda _, place: F.get("cells", place)
    known = F.transform(F.transform("header", cell), lambda text: F.when(~text.isin("", "NA"), text))
    return joined.select("file_name", "record_no", "header", known.alias("cells"))


def export_tables(uploads: Uploads) -> tuple[DataFrame, DataFrame]:
    """The uploads as ``export_files`` and ``export_rows``, which all reports read; the path below the folder names a file."""
    file_id = F.xxhash64("file_name").alias("file_id")
    files = uploads.files.select(file_id, "file_name", "file_format", "encoding", "delimiter", "header", "uploaded_at")
    return files, uploads.records.select(file_id, (F.col("record_no") + 1).alias("line_no"), "cells")
