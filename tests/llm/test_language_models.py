"""Losses of the two language models held against counts by hand."""

import math
import random
from collections import Counter

import pytest

from tablescrub.llm import cross_entropy as ce


def counts_of(texts):
    pairs = Counter()
    for text in texts:
        words = text.split()
        pairs.update(zip([None, *words], words))
    words = Counter()
    for (_, word), n in pairs.items():
        words[word] += n
    return pairs, words


def loss_by_hand(text, pairs, words, different):
    total, last = 0.0, None
    for word in text.split():
        chance = (words[word] + 1) / (sum(words.values()) + different + 1)
        if last is not None:
            pair = (pairs[last, word] + ce.STRENGTH * chance) / (words[last] + ce.STRENGTH)
            chance = (1 - ce.PAIR_WEIGHT) * chance + ce.PAIR_WEIGHT * pair
        total, last = total - math.log(chance), word
    return total / len(text.split())


def test_rare_words_and_pairs_keep_their_own_counts(spark):
    # Two words fill most of the corpus, so that all others are below the share sent to tasks.
    rng = random.Random(7)
    texts = ["the end " * 60_000] + [" ".join(f"w{rng.randrange(40)}" for _ in range(30)) for _ in range(20)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    models = ce.fit_models(df.where("doc_id between 1 and 5"), df)
    target, every = counts_of(texts[1:6]), counts_of(texts)
    new = "w1 w2 never seen w3"
    other = spark.createDataFrame([(99, new)], "doc_id long, text string")
    scored = ce.score_difference(df, models).collect() + ce.score_difference(other, models).collect()
    assert len(scored) == len(texts) + 1
    for r in scored:
        text = new if r.doc_id == 99 else texts[r.doc_id]
        assert r.words == len(text.split())
        assert r.target_loss == pytest.approx(loss_by_hand(text, *target, len(every[1])))
        assert r.background_loss == pytest.approx(loss_by_hand(text, *every, len(every[1])))


@pytest.mark.parametrize("share", [1e-6, 0.015, 1.1])
def test_scores_do_not_depend_on_which_words_are_frequent(spark, monkeypatch, share):
    rng = random.Random(11)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 90}" for _ in range(40)) for _ in range(30)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(ce, "COMMON_SHARE", share)
    scored = ce.score_difference(df, ce.fit_models(df.where("doc_id < 6"), df)).collect()
    target, every = counts_of(texts[:6]), counts_of(texts)
    assert len(scored) == len(texts)
    for r in scored:
        assert r.target_loss == pytest.approx(loss_by_hand(texts[r.doc_id], *target, len(every[1])))
        assert r.background_loss == pytest.approx(loss_by_hand(texts[r.doc_id], *every, len(every[1])))
