"""Score texts with a bigram language model smoothed by deleted interpolation.

The probability of a word is a mixture of how often it followed the word before it, how often it occurs at
all, and an equal share for every word.  The weights of the mixture depend on how often the word before was
seen.  Expectation-maximisation learns them on training tokens, each taken out of the counts before it is
predicted, so that the counts are held out from what they are tested on.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slaframe.llm.exchange import TOTALS, answers, count_blocks, received, totals
from slaframe.llm.text_arrays import mixed, split_words
from slaframe.session import materialize

START, END = np.uint64(2), np.uint64(4)  # stand before the first and after the last word of a text
BUCKETS = 24  # of context counts, by powers of two


class _Tokens:
    """Tokens of a block: one key per word (even) and one per word with the word before it (odd)."""

    def __init__(self, rows: pa.Table):
        rows = rows.combine_chunks()
        texts = rows.column("text").chunk(0) if rows.num_rows else pa.array([], pa.string())
        words = split_words(texts, lower=True)
        even = ~np.uint64(1)
        self.bounds = words.bounds + np.arange(len(words.bounds))  # every text has an end, which is a token
        ends = self.bounds[1:] - 1
        self.words = np.full(int(self.bounds[-1]), END, np.uint64)
        inside = np.ones(len(self.words), bool)
        inside[ends] = False
        self.words[inside] = words.hashes & even
        before = np.concatenate([[START], self.words[:-1]]).astype(np.uint64)[: len(self.words)]
        before[self.bounds[:-1]] = START
        self.pairs = mixed(before * np.uint64(0x9E3779B97F4A7C15) + self.words) | np.uint64(1)
        self.training = rows.column("training").to_numpy().astype(bool)
        every = np.concatenate([self.words, self.pairs, np.full(len(texts), START, np.uint64)])
        self.keys, back = np.unique(every, return_inverse=True)
        n = len(self.words)
        self.word, self.pair, self.start = back[:n], back[n : 2 * n], back[2 * n] if len(texts) else 0
        self.before = np.concatenate([[self.start], self.word[:-1]])[:n]
        self.before[self.bounds[:-1]] = self.start
        self.learnt = np.repeat(self.training, np.diff(self.bounds))
        self.counts = np.bincount(back, weights=np.concatenate([self.learnt, self.learnt, self.training]), minlength=len(self.keys)).astype(np.int64)


def _shares(word: np.ndarray, pair: np.ndarray, before: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the context, and the bigram and unigram shares of each token."""
    bucket = np.minimum(np.log2(before + 1).astype(np.int64), BUCKETS - 1)
    return bucket, pair / np.maximum(before, 1), word / max(total, 1)


def mixture_weights(bins: pd.DataFrame, uniform: float, rounds: int = 60) -> np.ndarray:
    """Weights of bigram, unigram and uniform share for each bucket, by expectation-maximisation.

    ``bins`` counts held-out tokens (``times``) by ``bucket``, ``pair`` and ``word`` share.
    """
    weights = np.tile([0.3, 0.6, 0.1], (BUCKETS, 1))
    bucket, times = bins["bucket"].to_numpy(int), bins["times"].to_numpy(float)
    parts = np.stack([bins["pair"], bins["word"], np.full(len(bins), uniform)], axis=1).astype(float)
    for _ in range(rounds if len(bins) else 0):
        claims = weights[bucket] * parts
        claims *= (times / claims.sum(axis=1))[:, None]
        summed = np.stack([np.bincount(bucket, weights=claims[:, i], minlength=BUCKETS) for i in range(3)], axis=1) + [0.01, 0.1, 0.01]
        weights = summed / summed.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Learn a model from the rows where ``training`` holds and score every whole text with it.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that training has), ``train_tokens``, ``base_score``
    (log10 probability under add-one unigrams) and ``score`` (log10 probability under the mixture).  Tokens
    are lower-cased words between ASCII white space and one end for each text, so a null or empty text is an
    end alone.  Counts and mixture weights are learnt on all training rows.  Repeated rows count and are scored
    each on their own.  Without training rows every token is unknown.
    """
    n_blocks = count_blocks(docs)
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    blocks = docs.select(block.alias("block"), "doc_id", "text", F.coalesce(training, F.lit(False)).cast("int").alias("training"))

    def extract(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens = _Tokens(rows)
        return tokens.keys, tokens.counts

    def merge(keys: np.ndarray, own: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        times = np.add.reduceat(own, begins)
        words = (keys[begins] & np.uint64(1) == 0) & (keys[begins] != START)
        # A block is told what the others have: mostly nothing, which packs well.
        return np.repeat(times, np.diff([*begins, len(keys)])) - own, np.array([times[words].sum(), (times[words] > 0).sum()])

    replies = materialize(answers(blocks, n_blocks, extract, merge))
    counted = totals(replies)
    n_training, vocabulary = (int(counted[0]), int(counted[1])) if counted.ndim else (0, 0)
    replies = replies.where(F.col("block") != TOTALS)
    uniform = 1 / (vocabulary + 1)

    def held_out(rows: pa.Table, answered: pa.Table) -> pa.Table:
        """Training tokens by the shares they would have if they hadn't been counted, in steps of a few per cent."""
        tokens = _Tokens(rows)
        times = tokens.counts + received(answered)
        word, pair, before = (times[at[tokens.learnt]] - 1 for at in (tokens.word, tokens.pair, tokens.before))
        bucket, pair, word = _shares(word, pair, before, n_training - 1)
        steps = [np.where(share > 0, np.rint(16 * np.log2(np.maximum(share, 1e-300))), 1).astype(np.int64) for share in (pair, word)]
        bins, times = np.unique((bucket << 40) + (steps[0] + (1 << 19) << 20) + steps[1] + (1 << 19), return_counts=True)
        pair, word = ((bins >> shift & (1 << 20) - 1) - (1 << 19) for shift in (20, 0))
        return pa.table({"bucket": bins >> 40, "pair": pair, "word": word, "times": times})

    def together(function: Callable, columns: str) -> DataFrame:
        return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(function, columns)

    # However many tokens there are, steps and buckets bound the number of bins.
    bins = together(held_out, "bucket long, pair long, word long, times long")
    bins = bins.groupBy("bucket", "pair", "word").agg(F.sum("times").alias("times")).toPandas()
    for share in ("pair", "word"):
        bins[share] = np.where(bins[share] > 0, 0.0, np.exp2(bins[share] / 16))
    weights = mixture_weights(bins, uniform)

    def score(rows: pa.Table, answered: pa.Table) -> pa.Table:
        tokens = _Tokens(rows)
        times = tokens.counts + received(answered)
        seen = times[tokens.word]
        bucket, pair, word = _shares(seen, times[tokens.pair], times[tokens.before], n_training)
        mixed_share = weights[bucket, 0] * pair + weights[bucket, 1] * word + weights[bucket, 2] * uniform
        by_text = lambda values: np.add.reduceat(values, tokens.bounds[:-1]) if len(values) else values
        return pa.table(
            {
                "doc_id": rows.column("doc_id"),
                "n_tokens": pa.array(np.diff(tokens.bounds), pa.int64()),
                "n_known": pa.array(by_text((seen > 0).astype(np.int64)), pa.int64()),
                "train_tokens": pa.array(np.full(rows.num_rows, n_training), pa.int64()),
                "base_score": pa.array(by_text(np.log10((seen + 1) / (n_training + vocabulary + 1)))),
                "score": pa.array(by_text(np.log10(mixed_share))),
            }
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return together(score, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
