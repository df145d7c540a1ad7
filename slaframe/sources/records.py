"""Export records as named text fields, one row per record and header position.

This is the long, layout-free view of an export: whatever its headers, each
cell becomes (file_id, line_no, col_pos, header, value).  It is a projection
of the records joined to their file's header (broadcast when small); nothing
is parsed yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slaframe.config import DEFAULT_SETTINGS, WORKBOOK_FORMATS, Settings
from slaframe.sources.tables import ExportTables


def named_fields(
    tables: ExportTables, formats: tuple[str, ...], missing: tuple[str, ...], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cells of the records of files in ``formats`` by header position.

    Positions run over the header; short records give null for the missing
    positions and cells beyond the header are dropped.  Cell texts in
    ``missing`` become null; all other text is kept exactly.
    """
    headers = tables.export_files.filter(
        F.lower("file_format").isin(*formats) & F.col("header").isNotNull()
    ).select("file_id", "header")
    records = tables.export_rows.select("file_id", "line_no", "cells")
    joined = records.join(headers, "file_id")
    exploded = joined.select("file_id", "line_no", "cells", F.posexplode("header").alias("pos", "header"))
    value = F.try_element_at(F.col("cells"), (F.col("pos") + 1).cast("int"))
    return exploded.select(
        "file_id",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("col_pos"),
        "header",
        F.when(value.isin(*missing), F.lit(None).cast("string")).otherwise(value).alias("value"),
    )


def csv_ingest(tables: ExportTables, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """CSV exports: empty cells and 'NA' are null."""
    return named_fields(tables, ("csv",), ("", "NA"), settings)


def workbook_ingest(tables: ExportTables, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """xlsx / xlsm exports (first sheet): 'NA' is null; numbers and day serials stay text."""
    return named_fields(tables, WORKBOOK_FORMATS, ("NA",), settings)
