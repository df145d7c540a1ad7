"""Remove passages that an earlier document already has.

A passage is a run of ``window`` words.  Documents are dealt into blocks by id order.  Each block asks for
all its passages whether an earlier block has them, and finds those repeated inside the block by itself.
Every word inside a repeated passage goes, so maximal repeated runs disappear as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slaframe.llm.exchange import TOTALS, answers, count_blocks, received
from slaframe.llm.text_arrays import split_words, utf8, window_hashes

LAST = np.iinfo(np.int64).max  # stands for the id of a document without one


def _blocks(docs: DataFrame, n_blocks: int) -> DataFrame:
    """Blocks in the order of the ids, with about as many documents each."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    cuts = rows.approxQuantile("doc_id", [i / n_blocks for i in range(1, n_blocks)], 0.1 / n_blocks) if n_blocks > 1 else []
    splits = [-float("inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    placed = Bucketizer(splits=splits, inputCol="place", outputCol="bucket", handleInvalid="keep").transform(rows.withColumn("place", F.col("doc_id").cast("double")))
    return placed.select(F.coalesce("bucket", F.lit(len(splits))).cast("long").alias("block"), "doc_id", "text")


def _windows(rows: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, object, pa.Array]:
    """Passages of a block in id order: their hashes, first words and documents."""
    rows = rows.sort_by("doc_id").combine_chunks()
    texts = rows.column("text").chunk(0) if rows.num_rows else pa.array([], pa.string())
    words = split_words(texts)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    hashes = window_hashes(words.hashes, window)
    whole = np.flatnonzero(doc[: len(hashes)] == doc[window - 1 :])
    return hashes[whole], whole, doc[whole], words, rows


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Drop every word of a run of ``window`` words that also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the remaining words, joined by one space).
    Words are split at ASCII white space and compared as they are.  All passages are judged on the texts as
    given, so it doesn't matter in which order they are removed.  A null or empty text has no words; a text
    shorter than ``window`` loses none.  Rows that share an id don't count against each other; rows without
    an id come last.
    """
    n_blocks = count_blocks(docs)
    blocks = _blocks(docs, n_blocks)

    def extract(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = np.unique(_windows(rows, window)[0])
        return keys, np.zeros(len(keys), np.int64)

    def merge(keys: np.ndarray, own: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seen = np.ones(len(keys), np.int64)  # keys of one kind stand in block order: all but the first were seen before
        seen[begins] = 0
        return seen, seen[:0]

    def clean(rows: pa.Table, replies: pa.Table) -> pa.Table:
        keys, first, doc, words, rows = _windows(rows, window)
        ids = rows.column("doc_id").fill_null(LAST).to_numpy()
        _, at, back = np.unique(keys, return_index=True, return_inverse=True)
        repeated = (received(replies)[back] > 0) | (ids[doc[at]][back] < ids[doc]) if len(keys) else np.zeros(0, bool)
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, first[repeated], 1)
        np.add.at(change, first[repeated] + window, -1)
        gone = np.cumsum(change)[:-1] > 0
        kept, removed = [], []
        data = utf8(rows.column("text").chunk(0))[0].tobytes() if rows.num_rows else b""
        offsets = utf8(rows.column("text").chunk(0))[1] if rows.num_rows else []
        for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            own = data[offsets[i] : offsets[i + 1]].split()
            out = gone[a:b]
            removed.append(int(out.sum()))
            kept.append(b" ".join([own[j] for j in np.flatnonzero(~out)] if removed[-1] else own).decode())
        return pa.table({"doc_id": rows.column("doc_id"), "n_words": pa.array(np.diff(words.bounds), pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    replies = answers(blocks, n_blocks, extract, merge).where(F.col("block") != TOTALS)
    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(clean, "doc_id long, n_words long, n_removed long, kept string")
