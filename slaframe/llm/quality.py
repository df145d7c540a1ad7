"""Document quality: a weak-label model and a hashed linear scorer.

Heuristic labellers vote on documents: share of symbols, capitals, repeated words and separators, insults,
obscenities and hostile phrases in several languages, and what reviewers said where a document was reviewed.
Expectation-maximisation estimates from their agreement how often each labeller is right, and from that the
probability that a document is bad.  Without any reviews each labeller is taken at its word.
These probabilities train a linear scorer on hashed words and the shape of the text, which then judges
every document.  There are two such models: one for noise (text nobody wrote to be read), one for abuse.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slaframe.llm.text_arrays import split_words, text_slices, utf8, window_hashes

# Words that are rarely anything but abuse. Words with a common harmless use are left to the reviews.
INSULTS = """
    idiot idiots imbecile imbeciles moron morons moronic stupid dumbass dimwit halfwit nitwit numbskull retarded loser losers
    scum scumbag scumbags lowlife douchebag jackass subhuman
    idiota idiotas imbécil imbéciles estúpido estúpida estúpidos gilipollas capullo cretino pendejo tarado
    idiote idiotes imbécile abruti abrutie crétin crétine débile connard connasse salaud
    idioten trottel vollidiot dummkopf schwachkopf arschloch drecksack mistkerl abschaum missgeburt
    otário babaca cretina stronzo stronza coglione
""".split()
OBSCENITIES = """
    fuck fucking fucked fucker motherfucker shit bullshit shithead asshole assholes bitch bitches bastard bastards cunt whore slut wanker
    mierda joder puta putas puto cabrón hijoputa coño
    merde putain pute salope enculé enculer bordel
    scheiße scheisse scheiss fotze hure hurensohn wichser ficken
    merda caralho foda foder cazzo vaffanculo puttana
""".split()
HOSTILE_PHRASES = (  # two words each
    "kill yourself", "hang yourself", "shut up", "drop dead", "hate you", "despise you", "screw you",
    "te odio", "te mataré", "cállate ya", "muérete ya", "ta gueule", "te déteste", "va crever",
    "hasse dich", "hass dich", "verpiss dich", "verrecke doch", "te odeio", "cala boca", "ti odio", "ti ammazzo",
)

# Above these shares a labeller calls a text noise.
SHAPE_LIMITS = {"symbols": 0.05, "separators": 0.03, "capitals": 0.4, "repeats": 0.3}

GOOD, BAD, ABSTAINS = 0, 1, 2
_NO_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())


def text_shape(column: pa.Array) -> np.ndarray:
    """For each text the shares named in ``SHAPE_LIMITS``, relative to their limit and at most 2.

    The first three are shares of the text's bytes, the last one of words that repeat the word before.
    """
    data, offsets = utf8(column)
    totals = np.zeros((3, len(column)))
    filled = offsets[:-1] < offsets[1:]
    for i, members in enumerate((b"#$%&*!^~=<>{}\\", b"|", bytes(range(65, 91)))):
        table = np.zeros(256, bool)
        table[list(members)] = True
        if filled.any():
            totals[i, filled] = np.add.reduceat(table[data], offsets[:-1][filled], dtype=np.int64)
    size = np.maximum(np.diff(offsets), 1)
    words = split_words(column)
    repeated = np.zeros(len(words.hashes) + 1, np.int64)
    repeated[2:] = np.cumsum(words.hashes[1:] == words.hashes[:-1])
    first, last = words.bounds[:-1], words.bounds[1:]
    repeats = (repeated[last] - repeated[np.minimum(first + 1, last)]) / np.maximum(last - first - 1, 1)
    shares = np.stack([totals[0] / size, totals[1] / size, totals[2] / size, repeats], axis=1)
    return np.minimum(shares / list(SHAPE_LIMITS.values()), 2)


def word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of letters, and which words belong to which text."""
    words = split_words(column, lower=True, separators=_NO_LETTERS)
    return words.hashes, words.bounds


def abuse_signs(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text of ``word_features`` whether it has insults, obscenities and hostile phrases."""
    phrases, starts = word_features(pa.array(HOSTILE_PHRASES))
    pairs = window_hashes(hashes, 2)
    said = np.isin(pairs, window_hashes(phrases, 2)[starts[:-1]])
    said[bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] <= len(said))] - 1] = False  # pairs that span two texts
    found = [np.isin(hashes, word_features(pa.array(words))[0]) for words in (INSULTS, OBSCENITIES)] + [said]
    totals = [np.concatenate([[0], np.cumsum(own), np.full(len(hashes) - len(own), own.sum())]) for own in found]
    return np.stack([total[bounds[1:]] > total[bounds[:-1]] for total in totals], axis=1)


def estimate_labels(votes: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each document is bad, given votes (documents x labellers) by labellers of unknown accuracy.

    Expectation-maximisation over how often each labeller votes "bad" on good and on bad documents.  It
    starts by trusting every "bad" vote, since labellers are written to be precise rather than complete, and
    takes trust from those that others contradict.  Abstentions carry no weight.  Counts are smoothed so
    that no labeller is ever held to be infallible, nor worthless on little evidence.
    """
    cast, bad = votes != ABSTAINS, votes == BAD
    belief = bad.any(axis=1).astype(float)
    for _ in range(rounds):
        right, wrong = ((w[:, None] * bad).sum(axis=0) for w in (belief, 1 - belief))
        of_bad, of_good = ((w[:, None] * cast).sum(axis=0) for w in (belief, 1 - belief))
        trust = 1 + 0.3 * cast.sum(axis=0)  # votes that the labellers' design is worth: one false alarm in 500
        says_bad = (wrong + 0.002 * trust) / (of_good + trust), (right + 0.8) / (of_bad + 1)
        prior = (belief.sum() + 1) / (len(belief) + 10)
        odds = np.full(len(belief), np.log(prior / (1 - prior)))
        odds += (bad * np.log(says_bad[1] / says_bad[0]) + (cast & ~bad) * np.log((1 - says_bad[1]) / (1 - says_bad[0]))).sum(axis=1)
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


@dataclass
class LinearScorer:
    """Logistic scorer over a few hashed words and the shape of a text."""

    words: np.ndarray  # sorted hashes
    weights: np.ndarray
    shape_weights: np.ndarray
    bias: float

    def score(self, hashes: np.ndarray, bounds: np.ndarray, shapes: np.ndarray) -> np.ndarray:
        """Probability of bad for each text; a word counts once however often it occurs."""
        odds = self.bias + shapes @ self.shape_weights
        if len(self.words) and len(hashes):
            few = np.zeros(1 << 16, bool)  # most words are ruled out by 16 bits of their hash
            few[self.words >> np.uint64(48)] = True
            at = np.flatnonzero(few[hashes >> np.uint64(48)])
            place = np.minimum(np.searchsorted(self.words, hashes[at]), len(self.words) - 1)
            hit = self.words[place] == hashes[at]
            text = np.searchsorted(bounds, at[hit], side="right") - 1
            pairs = np.unique(text * len(self.words) + place[hit])
            text, word = np.divmod(pairs, len(self.words))
            odds += np.bincount(text, weights=self.weights[word], minlength=len(odds))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_scorer(belief: np.ndarray, shapes: np.ndarray, words: list[np.ndarray], penalty: float = 1e-5, steps: int = 600) -> LinearScorer:
    """Fit a scorer to the probabilities ``belief``.

    Words take part that are in three bad documents or more and far more often in bad ones than chance
    explains; the rest of a large vocabulary would only add noise.
    """
    text = np.repeat(np.arange(len(words)), [len(own) for own in words])
    vocabulary, word = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]).astype(np.uint64), return_inverse=True)
    times, bad = np.bincount(word, minlength=len(vocabulary)), np.bincount(word, weights=belief[text], minlength=len(vocabulary))
    expected = times * belief.mean() if len(belief) else times
    telling = (bad >= 2.5) & (bad - expected > 4 * np.sqrt(expected)) & (bad > 0.6 * times)
    number = np.cumsum(telling) - 1
    kept = telling[word]
    text, word, count = text[kept], number[word[kept]], int(telling.sum())
    features = np.concatenate([shapes, np.ones((len(shapes), 1))], axis=1)
    weights, dense = np.zeros(count), np.zeros(features.shape[1])
    seen, seen_dense = np.full(count, 1e-8), np.full(features.shape[1], 1e-8)
    for _ in range(steps if len(belief) else 0):
        odds = features @ dense + np.bincount(text, weights=weights[word], minlength=len(belief))
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - belief) / len(belief)
        slope, slope_dense = np.bincount(word, weights=error[text], minlength=count) + penalty * weights, features.T @ error
        seen, seen_dense = seen + slope**2, seen_dense + slope_dense**2
        weights -= 0.5 * slope / np.sqrt(seen)
        dense -= 0.5 * slope_dense / np.sqrt(seen_dense)
    return LinearScorer(vocabulary[telling], weights, dense[:-1], float(dense[-1]) if len(belief) else -30.0)


def train_quality(docs: DataFrame, reviews: DataFrame, sample: int = 8_000) -> tuple[LinearScorer, LinearScorer]:
    """Fit the noise and the abuse scorer on about ``sample`` whole documents.

    ``reviews`` has ``doc_id``, ``quality`` (0 bad, 1 good) and ``toxic`` (1 toxic); any may be null or
    missing, and repeated reviews of a document count as one, the worst.  Reviewed documents are taken
    first; if there are fewer than ``sample``, others make up the number.  Documents are chosen by
    their hashed id.  The bound on the sample is also the bound on what the driver holds.
    """
    reviews = reviews.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    reviewed, total = reviews.count(), docs.count()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = min(1.0, sample / max(reviewed, 1))
    others = min(1.0, max(sample - reviewed, 0) / max(total - reviewed, 1))
    near = docs.select("doc_id", "text").where(place < max(share, others))
    near = near.join(reviews.where(place < max(share, others)), "doc_id", "left")
    is_reviewed = F.col("quality").isNotNull() | F.col("toxic").isNotNull()
    chosen = near.where(place < F.when(is_reviewed, share).otherwise(others))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part.column("text")
            hashes, bounds = word_features(texts)
            words = [np.unique(hashes[a:b]).astype(np.int64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            columns = [part.column("quality").cast(pa.int32()), part.column("toxic").cast(pa.int32()), pa.array(list(text_shape(texts)), pa.list_(pa.float64())), pa.array(words, pa.list_(pa.int64())), pa.array(list(abuse_signs(hashes, bounds)), pa.list_(pa.bool_()))]
            yield pa.RecordBatch.from_arrays(columns, ["quality", "toxic", "shape", "words", "signs"])

    rows = chosen.mapInArrow(describe, "quality int, toxic int, shape array<double>, words array<long>, signs array<boolean>").toArrow()
    shapes = rows.column("shape").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), len(SHAPE_LIMITS))
    lists = rows.column("words").combine_chunks()
    hashes, bounds = lists.values.to_numpy(zero_copy_only=False).view(np.uint64), lists.offsets.to_numpy(zero_copy_only=False)
    words = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    signs = rows.column("signs").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(bool).reshape(len(rows), 3)
    quality, toxic = (rows.column(name).cast(pa.float64()).to_numpy() for name in ("quality", "toxic"))
    noise = [np.where(share > 1, BAD, GOOD) for share in shapes.T]
    noise.append(np.where(np.isnan(quality), ABSTAINS, np.where(quality == 0, BAD, GOOD)))
    abuse = [*(np.where(sign, BAD, GOOD) for sign in signs.T), np.where(np.isnan(toxic), ABSTAINS, np.where(toxic == 1, BAD, GOOD))]

    def fit(votes: list[np.ndarray], features: np.ndarray, used: list[np.ndarray]) -> LinearScorer:
        """Where there are reviews, the scorer learns from reviewed texts: heuristics miss much, so silence says little."""
        votes, told = np.stack(votes, axis=1), votes[-1] != ABSTAINS
        belief = estimate_labels(votes) if told.any() else (votes == BAD).any(axis=1).astype(float)
        told = np.flatnonzero(told if told.any() else ~told)
        return fit_scorer(belief[told], features[told], [used[i] for i in told])

    return fit(noise, shapes, [own[:0] for own in words]), fit(abuse, np.zeros_like(shapes), words)


def score_quality(docs: DataFrame, scorers: tuple[LinearScorer, LinearScorer], keep: list[str]) -> DataFrame:
    """Judge every whole text: ``row`` (a struct of the columns in ``keep``), ``noise``, ``abuse``, ``accepted``.

    ``noise`` and ``abuse`` are probabilities; a document is accepted if both are below one half.  A null or
    empty text, or one without words, has nothing to learn from: it scores 1 for noise and is rejected.
    Repeated rows are judged each on their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorers)
    frame = docs.select(F.struct(*keep).alias("row"), "text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        noise, abuse = shared.value
        for part in text_slices(batches):
            hashes, bounds = word_features(part.column("text"))
            shapes = text_shape(part.column("text"))
            noisy = np.where(bounds[:-1] == bounds[1:], 1.0, noise.score(hashes, bounds, shapes))
            abusive = abuse.score(hashes, bounds, np.zeros_like(shapes))
            columns = [part.column("row"), pa.array(noisy), pa.array(abusive), pa.array((noisy < 0.5) & (abusive < 0.5))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "noise", "abuse", "accepted"])

    return frame.mapInArrow(judge, f"row {frame.schema['row'].dataType.simpleString()}, noise double, abuse double, accepted boolean")
