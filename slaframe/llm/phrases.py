"""Find collocations of each language: phrases much more frequent than their parts, by Toivonen's sampling.

A phrase can be frequent only if all its parts are.  A sample of documents proposes frequent phrases.  A pass
over all documents then counts every word, and every longer phrase whose parts were proposed: the proposals
and their negative border.  Where a part turns out frequent that wasn't proposed, phrases around it may have
been missed, and another pass counts those, until no such part is left.  So the sample saves work but never
changes a result.

These passes count hashes, which take a fraction of the room of the phrases.  Phrases that share a hash can
only look more frequent than they are.  A last pass counts those that look frequent by their own text.
Tasks hold proposals as bits of a bitmap of fixed size; sharing a bit costs time and changes nothing either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slaframe.llm.text_arrays import SPACES, lower_ascii, mixed, split_words, text_slices, utf8, window_hashes
from slaframe.session import materialize

ENDS = b".,;:!?\n\x0b\x0c\r"  # no phrase runs across these
PAGE_BITS = 32768  # of Spark's bitmap functions
PROPOSAL_BITS = PAGE_BITS << 12  # 16 MB
SAMPLE = 0.05  # share of documents that propose phrases

Proposals = np.ndarray | bool  # a bitmap, or all phrases (True) or none (False)


class SliceWords:
    """Words of a slice of documents (``text``, ``lang``, ``seed``), told apart by language."""

    def __init__(self, part: pa.RecordBatch) -> None:
        self.words = split_words(part.column("text"), lower=True, separators=SPACES + ENDS)
        self.data, _ = utf8(part.column("text"))
        self.rows = np.repeat(np.arange(part.num_rows), np.diff(self.words.bounds))
        self.seeds = part.column("seed").to_numpy().view(np.uint64)[self.rows]
        ends = np.zeros(256, bool)
        ends[list(ENDS)] = True
        piece = np.cumsum(ends[self.data])[self.words.starts] if len(self.data) else self.rows
        self.goes_on = (piece[1:] == piece[:-1]) & (self.rows[1:] == self.rows[:-1])  # whether the next word belongs to the same piece

    def __len__(self) -> int:
        return len(self.rows)

    def phrases(self, size: int) -> np.ndarray:
        """A hash of the phrase of ``size`` words that begins at each word, and of its language."""
        hashes = window_hashes(self.words.hashes, size)
        return mixed(hashes ^ self.seeds[: len(hashes)])

    def texts(self) -> pa.DictionaryArray:
        """Each word, in lower case."""
        separators = np.zeros(256, bool)
        separators[list(SPACES + ENDS)] = True
        edges = np.append(0, np.cumsum(self.words.ends - self.words.starts)).astype(np.int64)
        letters = np.ascontiguousarray(lower_ascii()[self.data[~separators[self.data]]])
        return pa.LargeStringArray.from_buffers(len(self), pa.py_buffer(edges), pa.py_buffer(letters)).dictionary_encode()


def _holds(proposals: Proposals, hashes: np.ndarray) -> np.ndarray:
    if isinstance(proposals, bool):
        return np.full(len(hashes), proposals)
    spots = hashes % np.uint64(PROPOSAL_BITS)
    return (proposals[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """The bits of all hashes: at most ``PROPOSAL_BITS``, whatever their number."""
    spots = hashes.select(F.col("hash").bitwiseAND(PROPOSAL_BITS - 1).alias("spot"))
    pages = spots.groupBy(F.floor(F.col("spot") / PAGE_BITS).alias("page")).agg(F.bitmap_construct_agg(F.col("spot") % PAGE_BITS).alias("bits"))
    bitmap = np.zeros((PROPOSAL_BITS // PAGE_BITS, PAGE_BITS // 8), np.uint8)
    for page, bits in pages.collect():
        bitmap[page] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def count_hashes(docs: DataFrame, longest: int, proposals: Proposals, counted: Proposals) -> DataFrame:
    """Count the hashes of phrases whose parts are all among the ``proposals``: ``size``, ``hash``, ``times``.

    Those whose parts were all ``counted`` before are left out; so are single words, if anything was counted.
    """
    held = docs.sparkSession.sparkContext.broadcast((proposals, counted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proposals, counted = held.value
        for part in text_slices(batches):
            words = SliceWords(part)
            hashes = words.phrases(1)
            together = now = np.ones(len(words), bool)
            before = np.full(len(words), counted is not False)
            for size in range(1, min(longest, len(words)) + 1):
                if size > 1:
                    now, before = now & _holds(proposals, hashes), before & _holds(counted, hashes)
                    hashes, together = words.phrases(size), together[:-1] & words.goes_on[size - 2 :]
                    now, before = together & now[:-1] & now[1:], together & before[:-1] & before[1:]
                found, times = np.unique(hashes[now & ~before], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), size, np.int32)), pa.array(found.view(np.int64)), pa.array(times)], ["size", "hash", "times"])

    return docs.mapInArrow(count, "size int, hash long, times long").groupBy("size", "hash").agg(F.sum("times").alias("times"))


def count_texts(docs: DataFrame, longest: int, likely: np.ndarray) -> DataFrame:
    """Count phrases that are likely frequent: ``lang``, ``phrase``, ``size``, ``times``.  The phrase of no words counts all."""
    held = docs.sparkSession.sparkContext.broadcast(likely)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, langs = SliceWords(part), part.column("lang").dictionary_encode()
            texts, lang = words.texts(), langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)[words.rows]
            word = texts.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            begins, shorter = np.ones(len(words) + 1, bool), np.append(lang, 0)  # what begins at each word, one word shorter
            for size in range(min(longest, len(words)) + 1):
                if size:
                    begins = begins[:-1] & _holds(held.value, words.phrases(size))
                if size > 1:
                    begins &= words.goes_on[size - 2 :]
                places = np.flatnonzero(begins[: len(words)])
                keys = shorter[places] << 32 | word[places + size - 1] if size else lang
                _, starts, same, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
                shorter[places] = same
                first = places[starts]
                written = [texts.dictionary.take(pa.array(word[first + i])) for i in range(size)]
                phrases = pc.binary_join_element_wise(*written, pa.scalar(" ", pa.large_string())).cast(pa.string()) if size else pa.array([""] * len(first))
                columns = [langs.dictionary.take(pa.array(lang[first])), phrases, pa.array(np.full(len(first), size, np.int32)), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "times"])

    return docs.mapInArrow(count, "lang string, phrase string, size int, times long").groupBy("lang", "phrase", "size").agg(F.sum("times").alias("times"))


def frequent_phrases(docs: DataFrame, least: int, longest: int, sample: float = SAMPLE) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in a language, with exact counts.

    The phrase of no words (``size`` 0) counts all words of a language.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).withColumn("seed", F.xxhash64("lang"))
    proposed = count_hashes(docs.sample(sample, seed=1), longest - 1, True, False).where(F.col("times") >= max(2, least * sample / 2))
    proposals, counted, likely = _bitmap(proposed), False, 0
    while counted is False or (proposals != counted).any():
        found = materialize(count_hashes(docs, longest, proposals, counted).where(F.col("times") >= least))
        likely = likely | _bitmap(found)
        proposals, counted = proposals | _bitmap(found.where(F.col("size") < longest)), proposals
    return materialize(count_texts(docs, longest, likely).where((F.col("times") >= least) | (F.col("size") == 0)))


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, most: int = 2000, inside: int = 50, sample: float = SAMPLE) -> DataFrame:
    """The ``most`` telling phrases of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase of 2 to ``longest`` words that occurs ``a`` times (``least`` or more) scores a * a / (l * r) in
    millionths, rounded down, where it is cut into two parts that occur ``l`` and ``r`` times; of all cuts the
    lowest score counts, and of equal ones the first.  A phrase is left out if a longer one that holds it
    occurs at least ``inside`` hundredths as often.  ``n`` counts all words of the language.

    Null and empty texts have no phrases; a null language is ``und``.  Repeated rows count each time.
    Counts may reach 16 digits.
    """
    frequent = frequent_phrases(docs, least, longest, sample)
    exact = F.col("times").cast("decimal(16,0)")
    counts = frequent.select("lang", "phrase", "size", exact.alias("a"))
    candidates = counts.where("size > 1")

    words = F.split("phrase", " ")
    text = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(k.alias("k"), text(F.lit(1), k).alias("left"), text(k + 1, F.col("size") - k).alias("right")))
    cut = candidates.select("lang", "phrase", "size", "a", F.inline(cuts))
    part = lambda side, times: counts.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("a").alias(times))
    cut = cut.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    cut = cut.withColumn("score", F.expr("1000000 * a * a div (l * r)"))
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # A phrase two or more words longer occurs no more often than one that is one word longer and lies within it.
    parts = F.array(text(F.lit(1), F.col("size") - 1), text(F.lit(2), F.col("size") - 1))
    longer = candidates.where("size > 2").select("lang", F.explode(parts).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    totals = frequent.where("size = 0").select("lang", F.col("times").alias("n"))
    long = lambda name: F.col(name).cast("long")
    return ranked.join(totals, "lang").select("lang", long("rank").alias("rank"), "phrase", long("a").alias("a"), long("cut.l").alias("l"), long("cut.r").alias("r"), "n", long("cut.score").alias("score"))
