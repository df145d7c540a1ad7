"""Find credentials in texts with a trigram inverted index.

For each rule a Boolean trigram query is derived from its regular expression: literal strings of which at
least one must occur in any match, and of each string all trigrams.  A block of texts is indexed once: for
each trigram that some rule asks for, the posting list of texts that have it.  A rule then intersects and
unites posting lists, and only the texts left are searched with the regular expression itself.  A rule
without mandatory trigrams searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as ops
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slaframe.llm.text_arrays import lower_ascii, text_slices, utf8

SPANS = "array<struct<kind:string,start:int,end:int>>"
MAX_ALTERNATIVES = 24  # of the literal strings followed at once while a query is derived


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)


# General assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Published token formats of common services.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

RULES = BASE_RULES + FORMAT_RULES


def mandatory_strings(pattern: str) -> list[frozenset[str]]:
    """Groups of lower-case strings; any match of ``pattern`` has at least one string of every group.

    Only strings of three characters or more help; a group with a shorter one is left out.
    """
    groups: list[frozenset[str]] = []

    def close(strings: set[str]) -> set[str]:
        if strings and min(map(len, strings)) >= 3:
            groups.append(frozenset(strings))
        return {""}

    def exact(node: tuple) -> set[str] | None:
        """The strings that a part of the pattern can match, if they are few."""
        op, value = node
        if op is ops.LITERAL:
            return {chr(value).lower()}
        if op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
            return {chr(code).lower() for _, code in value}
        if op is ops.SUBPATTERN:
            return joined(value[-1])
        if op is ops.BRANCH:
            sets = [joined(branch) for branch in value[1]]
            return set().union(*sets) if None not in sets else None
        if op is ops.MAX_REPEAT and value[:2] == (0, 1):
            inner = joined(value[2])
            return None if inner is None else inner | {""}
        return None

    def joined(nodes) -> set[str] | None:
        strings = {""}
        for node in nodes:
            part = exact(node)
            if part is None or len(part) * len(strings) > MAX_ALTERNATIVES:
                return None
            strings = {a + b for a, b in product(strings, part)}
        return strings

    strings = {""}
    for node in _parser.parse(pattern):
        part = exact(node)
        if part is None:
            strings = close(strings)
        elif len(part) * len(strings) > MAX_ALTERNATIVES:
            close(strings)
            strings = part
        else:
            strings = {a + b for a, b in product(strings, part)}
    close(strings)
    return groups


def _trigrams(string: str) -> set[int]:
    data = string.encode()
    return {data[i] << 16 | data[i + 1] << 8 | data[i + 2] for i in range(len(data) - 2)}


class TrigramIndex:
    """Posting lists of a block of texts for the trigrams in ``wanted`` (sorted), in lower case."""

    def __init__(self, column: pa.Array, wanted: np.ndarray, is_wanted: np.ndarray):
        data, offsets = utf8(column)
        self.size = len(column)
        self.postings: dict[int, np.ndarray] = {}
        if len(data) < 3:
            return
        data = lower_ascii()[data].astype(np.uint32)
        grams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        at = np.flatnonzero(is_wanted[grams])
        text = np.searchsorted(offsets, at, side="right") - 1
        whole = at + 2 < offsets[text + 1]
        pairs = np.unique(np.searchsorted(wanted, grams[at[whole]]) * self.size + text[whole])
        gram, text = np.divmod(pairs, self.size)
        bounds = np.searchsorted(gram, np.arange(len(wanted) + 1))
        self.postings = {int(key): text[bounds[i] : bounds[i + 1]] for i, key in enumerate(wanted)}

    def texts(self, groups: list[frozenset[str]]) -> np.ndarray:
        """Texts that have, for every group, all trigrams of one of its strings at least."""
        none = np.zeros(0, np.int64)
        found = np.arange(self.size)
        for group in groups:
            either = none
            for string in group:
                lists = [self.postings.get(gram, none) for gram in _trigrams(string)]
                either = np.union1d(either, reduce(np.intersect1d, lists))
            found = np.intersect1d(found, either)
        return found


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find the secrets in every whole text: ``doc_id`` and ``spans``.

    ``spans`` holds kind, start and end in characters (end exclusive), sorted by start and then in the
    order of ``rules``.  Matches of one kind never overlap; those of different kinds may.  A null or empty
    text has none.  Repeated rows are searched each on their own; other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [mandatory_strings(rule.pattern) for rule in rules]
        patterns = [rule.compiled() for rule in rules]
        grams = {gram for groups in queries for group in groups for string in group for gram in _trigrams(string)}
        wanted = np.array(sorted(grams), np.uint32)
        is_wanted = np.zeros(1 << 24, bool)
        is_wanted[wanted] = True
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for part in text_slices(batches):
            texts = part.column("text")
            index = TrigramIndex(texts, wanted, is_wanted)
            texts = texts.to_pylist()
            spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for order, (rule, groups, pattern) in enumerate(zip(rules, queries, patterns, strict=True)):
                for i in index.texts(groups):
                    for match in pattern.finditer(texts[i] or ""):
                        if len(match[rule.group]) >= rule.least:
                            spans[i].append((match.start(), order, match.end()))
            found = [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(own)] for own in spans]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, span)], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {id_type}, spans {SPANS}")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
