"""Collocations held against counts made in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tablescrub.llm.phrases import collocations


def expected(rows, max_words, least, cover, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, c in counts.items():
        n = sum(v for k, v in c.items() if len(k) == 1)
        found = []
        for phrase, a in c.items():
            inside = [b for longer, b in c.items() if len(longer) > len(phrase) and b >= least and f" {' '.join(phrase)} " in f" {' '.join(longer)} "]
            if len(phrase) > 1 and a >= least and not any(100 * b >= cover * a for b in inside):
                score, k = min((1_000_000 * a * a // (c[phrase[:k]] * c[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), c[phrase[:k]], c[phrase[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)}
    return out


@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_collocations_equal_plain_counts(spark, max_words):
    rng = random.Random(1)
    words = ["New", "york", "city", "Ünder", "é", "a b", "x,", "y!", "z\n", "the", "of"]
    rows = []
    for _ in range(400):
        text = "".join(rng.choice(words) + rng.choice((" ", "  ", "\t")) + rng.choice(("", "", "new york city ")) for _ in range(rng.randrange(12)))
        rows.append((rng.choice(("en", "de", None)), text))
    rows += [("en", None), ("en", ""), (None, " . , \n"), ("en", "one two " * 40_000), rows[0], rows[0]]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, words int, w0 string")
    got = collocations(df, max_words=max_words, min_count=5, top=20)
    assert {tuple(r) for r in got.collect()} == expected(rows, max_words, 5, 50, 20)


def test_no_rows_have_no_collocations(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
