"""Look up corpus-wide facts about hashed keys for whole blocks of documents.

Counting every n-gram of a corpus with one row per n-gram and document costs far more than the text itself.
Here documents are dealt into blocks of bounded size.  A block sends each distinct key once, sorted and
packed, to the shard that owns this part of the key space; the shard merges what all blocks sent and answers
each block in the order of its keys.  A block can then be read again next to its answers.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 3 << 20  # text in a block, about; one longer document makes a block of its own size

TOTALS = -1

PACKED = pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("keys", pa.binary()), ("own", pa.binary())])
ANSWERS = pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("answer", pa.binary())])


def pack(values: np.ndarray) -> bytes:
    """Whole numbers by significance: all first bytes, then all second ones, so that the many zeros compress."""
    return np.ascontiguousarray(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def count_blocks(docs: DataFrame) -> int:
    """Number of blocks that the texts need."""
    return max(1, ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES))


def answers(blocks: DataFrame, n_blocks: int, extract: Callable, merge: Callable) -> DataFrame:
    """Answer every block's keys: ``block``, ``shard``, ``answer`` (packed, in the order of the keys).

    ``extract`` turns a block (an Arrow table) into sorted distinct keys and a number for each.  ``merge``
    gets the keys of all blocks with these numbers, sorted by key and then block, with the position at which
    each key begins.  It returns a number for each, and totals of the shard.  Answers of a block's shards in
    order match its keys; the totals are the answers to block ``TOTALS``.
    """

    def send(rows: pa.Table) -> pa.Table:
        keys, own = extract(rows)
        shards = ((keys >> np.uint64(32)) * np.uint64(n_blocks)) >> np.uint64(32)
        bounds = [*np.flatnonzero(np.diff(shards, prepend=np.uint64(1 << 40))), len(keys)]
        parts = [(int(shards[a]), pack(np.diff(keys[a:b], prepend=np.uint64(0)).view(np.int64)), pack(own[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        block = rows.column("block")[0].as_py()
        return pa.Table.from_pylist([{"block": block, "shard": shard, "keys": packed, "own": numbers} for shard, packed, numbers in parts], PACKED)

    def reply(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        parts = [np.cumsum(unpack(data.as_py()).view(np.uint64), dtype=np.uint64) for data in rows.column("keys")]
        keys = np.concatenate(parts)
        own = np.concatenate([unpack(data.as_py()) for data in rows.column("own")])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        answer = np.zeros(len(keys), np.int64)
        answer[order], totals = merge(keys, own[order], begins)
        cuts = np.cumsum([len(part) for part in parts])[:-1]
        packed = [pack(part) for part in [*np.split(answer, cuts), totals]]
        shard = rows.column("shard")[0].as_py()
        return pa.table([[*rows.column("block").to_pylist(), TOTALS], [shard] * len(packed), packed], schema=ANSWERS)

    packed = blocks.groupBy("block").applyInArrow(send, "block long, shard long, keys binary, own binary")
    return packed.groupBy("shard").applyInArrow(reply, "block long, shard long, answer binary")


def totals(replies: DataFrame) -> np.ndarray:
    """Sum of all shards' totals; a handful of numbers for each shard."""
    rows = replies.where(F.col("block") == TOTALS).select("answer").collect()
    return np.sum([unpack(bytes(row["answer"])) for row in rows], axis=0)


def received(rows: pa.Table) -> np.ndarray:
    """A block's answers in the order of its keys."""
    parts = [unpack(data.as_py()) for data in rows.sort_by("shard").column("answer")]
    return np.concatenate([*parts, np.zeros(0, np.int64)])
