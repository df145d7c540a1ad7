"""Pack tokenised documents into as few sequences of a fixed length as possible, by minimum bin slack.

Each sequence takes the longest piece left and the combination of other pieces that fills it best.  A set of
all lengths that combinations can reach, held as the bits of one number, finds that combination.  Which pieces
fit together depends on their lengths alone, so the search works on one count for each length.  The same
combination serves again for as long as pieces of its lengths last.  So the search takes a few thousand steps
for any number of documents, and Spark deals the pieces to the places found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slaframe.llm.text_arrays import text_slices, utf8
from slaframe.session import materialize

CACHED_WORDS = 300_000  # distinct words whose tokens a Python worker keeps; it starts anew beyond that
WORDS_AT_ONCE = 1000  # what the tokenizer returns takes far more memory than the tokens


def _classes() -> np.ndarray:
    """1 for ASCII letters and digits, 2 for other visible ASCII characters, 0 for all other bytes."""
    return np.array([(1 if chr(byte).isalnum() else 2) if 0x20 < byte < 0x7F else 0 for byte in range(256)], np.uint8)


def _parts(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut into single words and marks, and how many parts each text has.

    No token runs from a visible character into a space, nor from a letter or digit into a mark.  So tokens of
    the parts are those of the text.  Cuts are made only after ASCII characters and accented Latin letters.
    """
    data, offsets = utf8(column)
    kind = _classes()[data]
    accented = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # without the signs for times and divided
    kind[1:][accented] = 1
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (kind[:-1] > 0) & (data[1:] == 0x20) | (kind[:-1] == 1) & (kind[1:] == 2)
    cut[offsets[:-1]] = True
    cut[-1] = False
    starts = np.flatnonzero(cut)
    parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    return parts, np.diff(np.searchsorted(starts, offsets))


class _Words:
    """Tokens of words seen so far, one after the other."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.places, self.tokens, self.bounds = tokenizer, {}, np.zeros(0, np.uint32), np.zeros(1, np.int64)
        vocabulary = tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)  # bytes of each token, if it spells one by a character
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))

    def tokenise(self, words: list[bytes], joined: bool) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the words, one after the other, and how many each has.

        Words that may follow each other in a text can be ``joined``: one long text takes far less time than many
        short ones.  The bytes of its tokens tell where each word ends; if they don't, each is tokenised alone.
        """
        if joined:
            ids = np.array(self.tokenizer.encode_batch_fast([str(b"".join(words), "utf-8", "replace")], add_special_tokens=False)[0].ids, np.uint32)
            ends, stops = np.cumsum(self.sizes[ids]), np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
            last = np.searchsorted(ends, stops)
            if len(ends) and ends[-1] == stops[-1] and (ends[last] == stops).all():
                return ids, np.diff(last, prepend=-1)
        texts = [str(word, "utf-8", "replace") for word in words]
        found = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """Places of the words; unknown ones are tokenised first."""
        if len(self.places) > CACHED_WORDS:
            self.__init__(self.tokenizer)
        new = [word for word in words if word not in self.places]
        # A space after a visible ASCII character always begins a new token.
        spaced = [word for word in new if word[0] == 0x20 < word[-1] < 0x7F]
        others = [word for word in new if not word[0] == 0x20 < word[-1] < 0x7F]
        new = spaced + others
        tokens, bounds, end = [self.tokens], [self.bounds], len(self.tokens)
        for group in (spaced, others):
            for first in range(0, len(group), WORDS_AT_ONCE):
                found, counts = self.tokenise(group[first : first + WORDS_AT_ONCE], joined=group is spaced)
                tokens.append(found)
                bounds.append(end + np.cumsum(counts))
                end = bounds[-1][-1]
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new)), strict=True))
        self.tokens, self.bounds = np.concatenate(tokens), np.concatenate(bounds)
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))


@lru_cache(maxsize=1)
def _words_of(model: str) -> _Words:
    """A worker's tokenizer and the words it has seen, for all its tasks."""
    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True
    return _Words(tokenizer)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end: int = 2) -> DataFrame:
    """Tokens of each document and an ``end`` token, cut into pieces of ``capacity`` tokens, of which the first may be shorter.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit numbers).  A null or empty text is an end token alone.  Names of special
    tokens in a text are ordinary text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary, of a fixed size

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words_of(model.value)
        for part in text_slices(batches):
            parts, counts = _parts(part.column("text"))
            coded = parts.dictionary_encode()
            places = words.look_up(coded.dictionary.to_pylist())[coded.indices.to_numpy(zero_copy_only=False)] if len(parts) else np.zeros(0, np.int64)
            sizes = words.bounds[places + 1] - words.bounds[places]
            ends = np.cumsum(sizes)
            tokens = words.tokens[np.repeat(words.bounds[places] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
            bounds = np.append(0, ends)[np.append(0, np.cumsum(counts))]
            ids = np.insert(tokens, bounds[1:], end).astype("<u4")  # each text's end token comes before the next text
            bounds = bounds + np.arange(len(bounds))
            rows, pieces, firsts, lengths = [], [], [], []
            for row, size in enumerate(np.diff(bounds).tolist()):
                cuts = [0, *range(size % capacity or capacity, size + 1, capacity)]
                rows += [row] * (len(cuts) - 1)
                pieces += range(len(cuts) - 1)
                firsts += cuts[:-1]
                lengths += np.diff(cuts).tolist()
            edges = np.append(0, np.cumsum(lengths)) * 4
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(ids)])
            columns = [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(firsts, pa.int64()), pa.array(lengths, pa.int64()), data.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The longest piece, with the combination of others that leaves the least room: how many of each length."""
    first = max(counts)
    room = capacity - first
    reached, steps = 1, []  # bit i is set if some combination is i long
    for length in sorted(counts, reverse=True):
        usable = min(counts[length] - (length == first), room // length)
        several = 1
        while usable > 0 and not reached >> room & 1:
            several = min(several, usable)
            steps.append((length, several, reached))
            reached |= reached << several * length & (2 << room) - 1
            usable -= several
            several *= 2
    chosen, filled = {first: 1}, reached.bit_length() - 1
    for length, several, before in reversed(steps):
        if not before >> filled & 1:
            chosen[length] = chosen.get(length, 0) + several
            filled -= several * length
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for all pieces: those of a ``length`` numbered from ``first`` on go to sequences from ``sequence`` on.

    Each of these sequences takes ``several`` of them, from ``offset`` on.
    """
    left, used, places, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        chosen = fullest(left, capacity)
        repeats = min(left[length] // several for length, several in chosen.items())
        offset = 0
        for length, several in chosen.items():
            places.append((length, used[length], sequence, several, offset))
            used[length] += several * repeats
            left[length] -= several * repeats
            offset += several * length
            if not left[length]:
                del left[length]
        sequence += repeats
    return pd.DataFrame(places, columns=["length", "first", "sequence", "several", "offset"], dtype=np.int64).sort_values(["length", "first"])


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece a place: its columns, ``sequence_id`` and ``offset``.  Each sequence is filled without gaps.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; its other columns are carried along.  Equal rows get
    places of their own.  Columns named like the new ones are replaced.
    """
    names = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    rows = materialize(pieces.select(F.struct(*names).alias("piece"), F.monotonically_increasing_id().alias("key")))
    # The upper bits of a key name the task that wrote it. Numbering the pieces of one length task by task
    # keeps a length that most pieces have out of a single partition.
    rows = rows.select("piece", "key", F.col("piece.length").alias("length"), F.shiftright("key", 33).alias("lot"))
    lots = materialize(rows.groupBy("length", "lot").agg(F.count("*").alias("number")))
    counts = {row["length"]: row["number"] for row in lots.groupBy("length").agg(F.sum("number").alias("number")).collect()}
    places = plan_sequences(counts, capacity)
    first, sequence, several, start = (places[name].to_numpy() for name in ("first", "sequence", "several", "offset"))
    ranges = (places["length"].to_numpy() << 44) + first  # in ascending order

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(ranges, (length.to_numpy() << 44) + number.to_numpy(), side="right") - 1
        turn, seat = np.divmod(number.to_numpy() - first[at], several[at])
        return pd.DataFrame({"sequence_id": sequence[at] + turn, "offset": start[at] + seat * length.to_numpy()})

    earlier = Window.partitionBy("length").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    lots = lots.select("length", "lot", F.coalesce(F.sum("number").over(earlier), F.lit(0)).alias("before"))
    numbered = rows.withColumn("own", F.row_number().over(Window.partitionBy("length", "lot").orderBy("key")) - 1).join(lots, ["length", "lot"])
    return numbered.select("piece", place("length", F.col("before") + F.col("own")).alias("place")).select("piece.*", "place.*")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids`` of all its pieces in order, and their ``doc_ids``."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = F.aggregate("pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(in_order.alias("pieces")).select("sequence_id", joined.alias("ids"), F.col("pieces.doc_id").alias("doc_ids"))
