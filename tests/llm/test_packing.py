"""Packing: pieces hold the tokenizer's own tokens and fill sequences without gaps; texts are made up for the test."""

import os
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slaframe.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    bits = ["kara", "Löwe", "it's", "  ", " ", "\n", " ", "　 ", "42", "?!", "é", "漢字 ", "<|endoftext|>", "\t", "a ", "😀 b", "x" * 50]
    texts = ["".join(rng.choice(bits) + rng.choice([" ", " ", ""]) for _ in range(rng.randrange(200))) for _ in range(120)]
    return [(i, text) for i, text in enumerate([*texts, None, "", " ", "word " * 5000, texts[0], texts[0]])] + [(0, texts[0]), (None, "no id")]


def test_pieces_are_the_tokens_of_the_text(spark, rows):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    unique = rows[:126]
    found = defaultdict(list)
    for row in packing.token_pieces(spark.createDataFrame(unique, "doc_id long, text string"), TOKENIZER, capacity=100).collect():
        found[row.doc_id].append(row)
    for doc_id, text in unique:
        own = sorted(found[doc_id], key=lambda row: row.piece)
        ids = np.concatenate([np.frombuffer(row.ids, "<u4") for row in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [row.length for row in own[1:]] == [100] * (len(own) - 1) and 0 < own[0].length <= 100
        assert [row.start for row in own] == np.cumsum([0, *(row.length for row in own[:-1])]).tolist()


def test_words_are_tokenised_together():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    words = packing._Words(tokenizer)
    texts = [b" kara", b" L\xc3\xb6we7", b"  it", b" ?!", b" x" * 40, b" \xe6\xbc\xa2a"]
    alone, together = words.tokenise(texts, joined=False), words.tokenise(texts, joined=True)
    assert [part.tolist() for part in alone] == [part.tolist() for part in together]
    calls = []

    class Counting:
        get_vocab = tokenizer.get_vocab

        def encode_batch_fast(self, batch, add_special_tokens):
            calls.append(len(batch))
            return tokenizer.encode_batch_fast(batch, add_special_tokens=add_special_tokens)

    packing._Words(Counting()).look_up(texts)
    assert calls == [1]


def test_sequences_have_no_gaps_and_lose_nothing(spark, rows):
    table = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, offset string")
    pieces = packing.token_pieces(table.repartition(5), TOKENIZER, capacity=100)
    packed = packing.pack(pieces, capacity=100)
    places = defaultdict(list)
    for row in packed.collect():
        places[row.sequence_id].append((row.offset, row.length))
    for own in places.values():
        ends = [offset + length for offset, length in sorted(own)]
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 100
    total = pieces.agg(F.sum("length")).first()[0]
    assert sum(length for own in places.values() for _, length in own) == total
    assert len(places) <= 1.01 * total / 100 + 1
    made = packing.sequences(packed).agg(F.sum(F.length("ids")), F.sum(F.size("doc_ids"))).first()
    assert tuple(made) == (4 * total, packed.count())


def test_no_combination_fills_a_sequence_better():
    rng = random.Random(8)
    for _ in range(200):
        counts = {rng.randrange(1, 40): rng.randrange(1, 4) for _ in range(5)}
        chosen = packing.fullest(counts, 50)
        assert all(several <= counts[length] for length, several in chosen.items()) and max(counts) in chosen
        sums = (sum(length * several for length, several in zip(counts, use, strict=True)) for use in product(*(range(n + 1) for n in counts.values())) if use[list(counts).index(max(counts))])
        assert sum(length * several for length, several in chosen.items()) == max(total for total in sums if total <= 50)


def test_no_pieces(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(table, TOKENIZER)).count() == 0
