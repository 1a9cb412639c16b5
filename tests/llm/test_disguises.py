"""Insults spread over several pieces, and clean texts with single letters.
All texts are made up for the test."""

import itertools
import random

import pytest

from tablescrub.llm import toxicity
from tablescrub.llm.toxicity import BREAK, DROP_COST, EDGE, JOIN_COST, LOOKALIKES, REPEAT_COST, SUBSTITUTE_COST

WORDS = (
    "you are a i it the close closer service services hello plan we see seen some rose lost long other letter under serve "
    "below person reason series user use lose lot slow also later late lesson low loud order"
).split()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)

    def text(n):
        return " ".join(rng.choice(WORDS) for _ in range(n))

    rows = [(f"{text(25)} {'loser' if k % 4 == 0 else 'letter'} {text(9)}", int(k % 4 == 0)) for k in range(400)]
    return toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))


@pytest.mark.parametrize(
    "text",
    ["you are a l o s e r", "y o u l o s e r", "l o s e r.", "(l o s e r)", "l  o  s  e  r", "you lo ser", "you_loser",
     "see the L-O-S-E-R", "you l 0 s 3 r", "l o o o s s e r", "you are a l0s3r"],
)
def test_spread_insults_are_found(model, text):
    assert model.probability(model.evidence(text)) > 0.5


@pytest.mark.parametrize(
    "text",
    ["a c l o s e r plan", "hello services", "i see a person below", "J. R. R. Loe and S. E. Rose", "plan a b c d e", "", "7.0.0.1.5.3.9", "we see lo"],
)
def test_clean_texts_stay_clean(model, text):
    assert model.probability(model.evidence(text)) < 0.5


def test_digits_between_marks_read_like_digits_alone(model):
    assert model.restore("1.0.5.3.7") == model.restore("10537")


def test_lattice_equals_an_exhaustive_search(model):
    chars, width = model.chars, model.chars.order - 1

    def readings(ch, before):
        if ch == BREAK:
            return [("", JOIN_COST), (BREAK, 0.0)]
        found = [(x, 0.0 if x == ch else SUBSTITUTE_COST) for x in (ch if ch.isalpha() else "") + LOOKALIKES.get(ch, "")]
        if ch == before:
            return [*found, ("", REPEAT_COST)]
        return found if ch.isalpha() else [*found, ("", DROP_COST if ch.isdigit() else 0.0)]

    def cost(path):
        total, context = 0.0, EDGE * width
        for letter, extra in path:
            total += extra
            if letter == BREAK:
                total, context = total + chars.cost(context, EDGE), EDGE * width
            elif letter:
                total, context = total + chars.cost(context, letter), (context + letter)[-width:]
        return total + chars.cost(context, EDGE)

    for text in ("l o s e r", "a lo ser", "y0u l 0 s3r", "1 1 ee", "se e lo t", "a!i 7"):
        paths = itertools.product(*[readings(ch, before) for before, ch in zip([""] + list(text), text)])
        best = "".join(letter for letter, _ in min(paths, key=cost))
        assert toxicity.restore_word(text, chars) == best


def test_long_runs_of_single_letters_take_one_pass(model):
    assert model.evidence("l o s e r " * 20_000) > 0
