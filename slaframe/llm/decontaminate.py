"""Find passages of benchmark items in documents with an Aho-Corasick automaton.

Texts are compared as lower-cased words of letters and digits, so punctuation, case and spacing don't hide
a copied passage.  Every run of ``window`` item words is a pattern; an item with fewer words is one pattern.
The automaton steps from word to word, not from letter to letter, which keeps it small.
A document is scanned once for all patterns, and matches are mapped back to its original text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slaframe.llm.text_arrays import text_slices
from slaframe.session import materialize

# Bytes of the patterns that one automaton holds.
AUTOMATON_BYTES = 2 << 20

RUN = pa.struct([(name, pa.int32()) for name in ("first", "last", "start", "end")])
FOUND = "n_words long, hits array<struct<first:int,last:int,start:int,end:int>>, items array<string>"


class Patterns(NamedTuple):
    """Patterns for one automaton."""

    numbers: dict[bytes, int]  # of each word that occurs in a pattern, from 1
    items: dict[tuple[int, ...], set[str]]  # for each pattern, as word numbers, the items that have it


def _word_table() -> bytes:
    """Byte table: A-Z in lower case; ASCII other than letters and digits becomes a space."""
    table = bytearray(range(256))
    for byte in range(128):
        table[byte] = ord(chr(byte).lower()) if chr(byte).isalnum() else 32
    return bytes(table)


_WORDS = _word_table()


def _patterns(items: Iterable[tuple], window: int) -> Iterator[Patterns]:
    """All patterns, in groups small enough for one automaton."""
    group, size = Patterns({}, {}), 0
    for item_id, text in items:
        words = (text or "").encode().translate(_WORDS).split()
        length = min(window, len(words))
        for first in range(len(words) - length + 1 if words else 0):
            run = words[first : first + length]
            pattern = tuple(group.numbers.setdefault(word, len(group.numbers) + 1) for word in run)
            if pattern not in group.items:
                group.items[pattern] = set()
                size += sum(map(len, run)) + length
            if item_id is not None:
                group.items[pattern].add(str(item_id))
        if size >= AUTOMATON_BYTES:
            yield group
            group, size = Patterns({}, {}), 0
    yield group


def _automaton(patterns: Patterns) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for pattern, found in patterns.items.items():
        automaton.add_word(pattern, (len(pattern), found))
    automaton.make_automaton()
    return automaton


def _scan(words: list[bytes], numbers: dict[bytes, int], automaton: ahocorasick.Automaton) -> tuple[list[tuple[int, int]], set[str]]:
    """First and last word of every occurrence in a text, and their items."""
    runs: list[tuple[int, int]] = []
    items: set[str] = set()
    for last, (length, found) in automaton.iter(tuple([numbers.get(word, 0) for word in words])):
        runs.append((last - length + 1, last))
        items |= found
    return runs, items


def _placed(raw: bytes, runs: list[tuple[int, int]]) -> list[dict]:
    """Merge runs that touch or overlap; add where they start and end in the original text, in characters."""
    merged: list[list[int]] = []
    for first, last in sorted(runs):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    inside = np.frombuffer(raw.translate(_WORDS), np.uint8) != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    characters = np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
    return [
        {"first": first, "last": last, "start": int(characters[edges[2 * first]]) - 1, "end": int(characters[edges[2 * last + 1] - 1])}
        for first, last in merged
    ]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], window: int = 10) -> DataFrame:
    """Scan every whole text of ``docs`` for passages of ``benchmark`` (``item_id``, ``text``).

    Returns one row per document row: ``row`` (a struct of the columns in ``keep``, so no name can clash),
    ``n_words``, ``hits`` (runs of hit words by number, with start and end in characters of the original
    text, end exclusive) and ``items`` (ids of the items with a passage in the text, sorted as strings).

    A null or empty text has no words and no hits; an item without words matches nothing; repeated items
    count once; an item without an id still marks words but isn't listed.  An empty benchmark hits nothing.
    One automaton holds the patterns of a usual benchmark.  Those of a larger one are split by size, with
    one pass over the documents for each part and what was found written in between, so that memory stays
    bounded for any benchmark.
    """
    context = docs.sparkSession.sparkContext
    parts = [context.broadcast(group) for group in _patterns(benchmark.select("item_id", "text").toLocalIterator(), window)]
    nothing = F.from_json(F.lit("{}"), FOUND)
    kept_text = "text" in keep  # then it isn't sent to the tasks twice
    found = docs.select(F.struct(*keep).alias("row"), *([] if kept_text else ["text"]), nothing["hits"].alias("hits"), nothing["items"].alias("items"))
    row = found.schema["row"].dataType.simpleString()
    for place, part in enumerate(parts):
        final = place == len(parts) - 1

        def scan(batches: Iterator[pa.RecordBatch], part=part, final=final) -> Iterator[pa.RecordBatch]:
            numbers, automaton = part.value.numbers, _automaton(part.value) if part.value.items else None
            if kept_text:
                batches = (batch.append_column("text", batch.column("row").field("text")) for batch in batches)
            for rows in text_slices(batches):
                counts, hits, items = [], [], []
                for text, old_hits, old_items in zip(rows.column("text").cast(pa.binary()).to_pylist(), rows.column("hits").to_pylist(), rows.column("items").to_pylist(), strict=True):
                    text = text or b""
                    words = text.translate(_WORDS).split()
                    runs, names = _scan(words, numbers, automaton) if automaton and words else ([], set())
                    runs += [(run["first"], run["last"]) for run in old_hits or ()]
                    counts.append(len(words))
                    hits.append(_placed(text, runs) if runs else [])
                    items.append(sorted(names.union(old_items or ())))
                columns = {"row": rows.column("row")} | ({} if final or kept_text else {"text": rows.column("text")})
                columns |= {"n_words": pa.array(counts, pa.int64()), "hits": pa.array(hits, pa.list_(RUN)), "items": pa.array(items, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_pydict(columns)

        found = found.mapInArrow(scan, f"row {row}, {'' if final or kept_text else 'text string, '}{FOUND}")
        found = found if final else materialize(found)
    return found


def hit_words(hits: str = "hits") -> Column:
    """Number of words inside any passage."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda total, run: total + run["last"] - run["first"] + 1)
