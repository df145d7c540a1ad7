"""Collocations against a plain count; all texts are made up for the test."""

import random
import re
from collections import Counter

import pytest

from slaframe.llm import phrases


def brute_force(rows, least, most, inside):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + size]) for size in (1, 2, 3) for i in range(len(words) - size + 1))
    found = []
    candidates = {key: a for key, a in counts.items() if len(key) > 2 and a >= least}
    longer = Counter()
    for (lang, *words), a in candidates.items():
        if len(words) == 3:
            for part in (words[:2], words[1:]):
                longer[lang, *part] = max(longer[lang, *part], a)
    for key, a in candidates.items():
        lang, *words = key
        cuts = [(10**6 * a * a // (l * r), k, l, r) for k in range(1, len(words)) for l, r in [(counts[lang, *words[:k]], counts[lang, *words[k:]])]]
        score, _, l, r = min(cuts)
        if 100 * longer[key] < inside * a:
            found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranks, result = Counter(), []
    for lang, score, a, phrase, l, r in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= most:
            result.append((lang, ranks[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return result


@pytest.mark.parametrize("sample", [0.0, 0.3, 1.0])  # whatever the sample proposes, nothing changes
def test_collocations(spark, sample):
    rng = random.Random(2)
    words = ["kara", "Lone", "mido", "ésel", "terpos", "sun", "ra", "NE"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", " - "]) for _ in range(n))
    rows = [(i, text(rng.randrange(60)) + rng.choice(["", "new york city "]) * 3, rng.choice(["aa", "aa", "bb", None])) for i in range(150)]
    rows += [(900, None, "aa"), (901, "", "cc"), (902, "...", None), (903, text(5000), "bb"), (904, "so so so so so so so so so so so so", "dd"), rows[3], rows[3]]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, lang string, size int, phrase string")
    found = phrases.collocations(table, least=10, most=40, sample=sample).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 10, 40, 50)


def test_no_documents(spark):
    table = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert phrases.collocations(table).count() == 0
