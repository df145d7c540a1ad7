"""Language identification by prediction by partial matching (PPM).

Each language has a variable-order byte context tree: how often every byte followed the one to ``order``
bytes before it.  A text is "compressed" with every tree under these frozen counts; the language whose
tree gives the shortest code wins.  The code length of a byte is exact: it is coded in its longest known
context, or escapes to the next shorter one with the escape probability of method C (distinct followers
over all), where bytes already ruled out by the longer context are excluded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slaframe.llm.text_arrays import text_slices, utf8

UNDETERMINED = "und"
FRACTION_BITS = 10  # code lengths are summed as whole numbers of 1/1024 bit, so sums don't depend on order


def _grams(column: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``order`` bytes before it, as one number; zero bytes stand before a text."""
    data, offsets = utf8(column)
    grams = data.astype(np.uint64)
    for back in range(1, order + 1):
        grams[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * back)
    firsts = offsets[:-1]
    for i in range(order):
        at = firsts[firsts + i < offsets[1:]] + i
        grams[at] &= np.uint64((1 << 8 * (i + 1)) - 1)
    return grams, offsets


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class ContextTree:
    """Frozen follower counts of one language, by context length."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self.order = order
        self.levels = []
        for length in range(order + 1):
            keys, back = np.unique(grams & np.uint64((1 << 8 * (length + 1)) - 1), return_inverse=True)
            times = np.bincount(back, weights=counts)
            contexts, owner = np.unique(keys >> np.uint64(8), return_inverse=True)
            # What the followers of a context weigh in the next shorter context: the mass that an escape excludes.
            shadow = np.zeros(len(contexts))
            if length:
                shorter = self.levels[-1]
                at, _ = _find(shorter[0], keys & np.uint64((1 << 8 * length) - 1))
                shadow = np.bincount(owner, weights=shorter[1][at])
            self.levels.append((keys, times, contexts, np.bincount(owner, weights=times), np.bincount(owner).astype(float), shadow))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Code length in bits of the last byte of each gram, given the bytes before it."""
        cost = np.zeros(len(grams))
        waiting = np.ones(len(grams), bool)
        out_mass, out_kinds = np.zeros(len(grams)), np.zeros(len(grams))
        for length in range(self.order, -1, -1):
            keys, times, contexts, totals, followers, shadow = self.levels[length]
            gram = grams & np.uint64((1 << 8 * (length + 1)) - 1)
            context, known = _find(contexts, gram >> np.uint64(8))
            at, hit = _find(keys, gram)
            kinds = followers[context] - out_kinds
            mass = totals[context] - out_mass
            here = waiting & known & (kinds > 0)
            part = np.where(hit, times[at], kinds)
            cost[here] += np.log2((mass + kinds)[here]) - np.log2(part[here])
            waiting &= ~(here & hit)
            out_mass = np.where(known, shadow[context], 0.0)
            out_kinds = np.where(known, followers[context], 0.0)
        cost[waiting] += np.log2(max(256 - self.levels[0][4][0], 1))
        return cost


@dataclass
class LanguageModel:
    """Context trees by language, with the code lengths of every gram seen in training worked out ahead."""

    languages: list[str]
    trees: list[ContextTree]
    order: int

    SLOT_BITS = 21

    def __post_init__(self) -> None:
        keys = [tree.levels[-1][0] for tree in self.trees]
        self.grams = np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)
        self.costs = self._exact(self.grams)
        self.slots = np.zeros(1 << self.SLOT_BITS, np.int32)
        self.slots[self._slot(self.grams)] = np.arange(len(self.grams))

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.SLOT_BITS)

    def _exact(self, grams: np.ndarray) -> np.ndarray:
        rounded = [np.rint(tree.bits(grams) * (1 << FRACTION_BITS)) for tree in self.trees]
        return np.array(rounded, np.int32).reshape(len(self.trees), len(grams))

    def code_lengths(self, column: pa.Array) -> np.ndarray:
        """Bits that each language's tree needs for each text: one row per language."""
        grams, offsets = _grams(column, self.order)
        filled = offsets[:-1] < offsets[1:]
        out = np.zeros((len(self.trees), len(filled)))
        if not len(grams) or not self.trees:
            return out
        at = self.slots[self._slot(grams)]
        missed = np.flatnonzero(self.grams[at] != grams)
        unseen, back = np.unique(grams[missed], return_inverse=True)
        unseen_costs = self._exact(unseen)
        for i in range(len(self.trees)):
            costs = self.costs[i][at]
            costs[missed] = unseen_costs[i][back]
            out[i, filled] = np.add.reduceat(costs, offsets[:-1][filled], dtype=np.int64)
        return out / (1 << FRACTION_BITS)


def train_languages(labelled: DataFrame, order: int = 4, texts_per_language: int = 400) -> LanguageModel:
    """Learn one context tree per language from ``doc_id``, ``text`` and ``lang`` of labelled documents.

    At most ``texts_per_language`` whole documents of each language are read, those with the smallest
    hashed ids; this bound also bounds the model.  Rows with a null in any of the three columns are left
    out.  Without labelled rows the model knows no language.
    """
    rows = labelled.select("doc_id", "text", "lang").dropna()
    place = F.xxhash64("doc_id")
    ranks = Window.partitionBy("lang").orderBy("place")
    cuts = (
        rows.select("lang", place.alias("place"))
        .withColumn("rank", F.row_number().over(ranks))
        .where(F.col("rank") <= texts_per_language)
        .groupBy("lang")
        .agg(F.max("place"))
        .collect()
    )
    # One bound per language, so the texts are filtered where they are read and never shuffled.
    cut = F.create_map(*[F.lit(value) for row in cuts for value in row])[F.col("lang")] if cuts else F.lit(None)
    chosen = rows.where(place <= cut).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            names = part.column("lang")
            for lang in names.unique().to_pylist():
                texts = part.filter(pa.compute.equal(names, lang)).column("text")
                grams, times = np.unique(_grams(texts, order)[0], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams.astype(np.int64), "times": times.astype(np.int64)})

    counted = chosen.mapInArrow(count, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    grams: pd.DataFrame = counted.toPandas()
    languages = sorted(grams["lang"].unique())
    trees = []
    for lang in languages:
        own = grams[grams["lang"] == lang]
        trees.append(ContextTree(own["gram"].to_numpy(np.uint64), own["times"].to_numpy(float), order))
    return LanguageModel(languages, trees, order)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text: ``doc_id``, ``lang_pred``, ``score``.

    ``score`` is the language's share of the probability that all trees together give the text.  Equal code
    lengths go to the language that sorts first.  A text that is null, empty or without any letter is
    ``und`` with score 0, as is every text when the model knows no language.  Repeated rows are
    predicted each on their own; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for part in text_slices(batches):
            bits = trees.code_lengths(part.column("text"))
            letters = part.column("letters").to_numpy(zero_copy_only=False)
            names, scores = np.full(part.num_rows, UNDETERMINED, object), np.zeros(part.num_rows)
            if trees.languages:
                best = bits.argmin(axis=0)
                share = 1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0)
                names = np.where(letters, np.array(trees.languages, object)[best], names)
                scores = np.where(letters, share, 0.0)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", letters.alias("letters")).mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double")
