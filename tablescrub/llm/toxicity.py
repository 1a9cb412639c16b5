"""Toxicity scores that see through disguised spelling.

A disguised word ("1d10t", "s c u m", "stuuupid") is treated as a message sent
over a noisy channel. Every character may stand for a few letters or for
nothing, which gives a lattice of possible spellings; a Viterbi search under
a character language model picks the likeliest one. Breaks between words are
part of the lattice: each can be kept or dropped. The restored words are then
looked up in a lexicon of telling word beginnings, learnt from labelled
documents.

Only the fit looks at labels. It learns from all labelled rows, and only counts
and sums of bounded size leave Spark; scoring reads every whole text once, in
Arrow batches, without a shuffle.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate, product

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.functions.let import let
from tablescrub.operators.prefilter import maybe_in
from tablescrub.scratch import Scratch

# What a character of a disguised word may stand for, besides itself.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
LETTERS = "abcdefghijklmnopqrstuvwxyz"
EDGE = "^"
BREAK = " "
SUBSTITUTE_COST, DROP_COST, REPEAT_COST, JOIN_COST = 1.0, 1.5, 0.3, 0.5

_MARKS = ".,;:?\"'()[]{}<>*#%&-_=/\\~`^»«¿¡…"
_MARKS_TO_BREAKS = str.maketrans(dict.fromkeys(_MARKS, BREAK))
# One letter for all that may stand for each other, so that a disguised word can be found before it is decoded.
_ALIKE = str.maketrans({ch: letters[0] for ch, letters in LOOKALIKES.items()} | {"l": "i", "£": "i"})
_SQUEEZE = {chr(ch): other for ch, other in (_ALIKE | _MARKS_TO_BREAKS).items()}
_SQUEEZE_ASCII = bytes(ord(_SQUEEZE.get(chr(b), chr(b))) if b < 128 else b for b in range(256))
_SQUEEZE_OTHERS = [(ch, other) for ch, other in _SQUEEZE.items() if not ch.isascii()]
_FRAGMENT = 3  # letters of a piece that may belong to the word before or after it
_TRIPLE = re.compile(r"(.)\1\1")
_RUN = re.compile(r"(.)\1+")
_SPLIT_WORDS = r"[\s\p{Punct}]+"


@dataclass(frozen=True)
class FitOptions:
    min_documents: int = 4  # documents a word beginning must occur in to enter the lexicon
    min_odds: float = 8.0  # how much likelier it must be in toxic documents
    min_surprise: float = 28.0  # log-likelihood ratio against chance; high, as millions of beginnings are tried
    max_lexicon: int = 20_000  # word beginnings kept, the most telling first
    beginnings: tuple[int, ...] = (4, 5, 6, 7)  # their lengths; whole words count too
    order: int = 4  # of the character language model


@dataclass
class CharModel:
    """Letter n-gram counts with interpolated back-off."""

    order: int
    counts: dict[str, float]
    _memo: dict[tuple[str, str], float] = field(default_factory=dict)

    def cost(self, context: str, letter: str) -> float:
        """Negative log-probability of ``letter`` after ``context``."""
        found = self._memo.get((context, letter))
        if found is None:
            p = 1.0 / (len(LETTERS) + 1)
            for n in range(len(context) + 1):
                history = context[len(context) - n :]
                total = self.counts.get(history + "*", 0.0)
                p = (self.counts.get(history + letter, 0.0) + 4.0 * p) / (total + 4.0)
            found = self._memo[context, letter] = -math.log(p)
        return found


def restore_word(word: str, model: CharModel) -> str:
    """The likeliest plain spelling of one disguised lower-case word, or of
    several with single spaces between them.

    A space is either kept, which ends a word and starts another, or dropped
    for ``JOIN_COST``. Work grows with the length of the text: a search state
    is only the last ``order - 1`` restored letters.
    """
    width = model.order - 1
    states: dict[str, tuple[float, tuple]] = {EDGE * width: (0.0, ())}
    before = ""
    for ch in word:
        if ch == BREAK:
            following = {context: (cost + JOIN_COST, path) for context, (cost, path) in states.items()}
            total, _, path = min((cost + model.cost(context, EDGE), context, path) for context, (cost, path) in states.items())
            states = following | {EDGE * width: (total, (path, BREAK))}
            continue
        readings = [(x, 0.0 if x == ch else SUBSTITUTE_COST) for x in (ch if ch.isalpha() else "") + LOOKALIKES.get(ch, "")]
        if ch == before:
            readings.append(("", REPEAT_COST))
        elif not ch.isalpha():
            readings.append(("", DROP_COST if ch.isdigit() else 0.0))
        following: dict[str, tuple[float, tuple]] = {}
        for context, (cost, path) in states.items():
            for letter, extra in readings:
                after = (context + letter)[-width:] if letter else context
                total = cost + extra + (model.cost(context, letter) if letter else 0.0)
                if after not in following or total < following[after][0]:
                    following[after] = (total, (path, letter) if letter else path)
        states, before = following, ch
    path = min((cost + model.cost(context, EDGE), context, path) for context, (cost, path) in states.items())[2]
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


def _capital_words(low: str) -> list[str]:
    """The words of a text with marks as breaks, lookalikes as one letter and
    capitals in front. Translating bytes is many times faster than characters."""
    for ch, other in _SQUEEZE_OTHERS:
        low = low.replace(ch, other)
    return low.encode("utf-8", "surrogatepass").translate(_SQUEEZE_ASCII).decode("utf-8", "surrogatepass").title().split()


def _stretched(head: str) -> set[str]:
    """The first four letters a word can have if letters of its beginning
    ``head`` are repeated."""
    if len(head) <= 1:
        return {head * n for n in range(1, 5)} if head else {""}
    return {(head[0] * n + rest)[:4] for n in range(1, 5) for rest in _stretched(head[1:])}


@dataclass
class ToxicityModel:
    """Lexicon weights, the character model, and the line that turns the
    evidence found in a text into a probability."""

    lexicon: dict[str, float]
    chars: CharModel
    lengths: tuple[int, ...]
    slope: float = 1.0
    offset: float = -3.0
    _memo: dict[str, tuple[str, float] | None] = field(default_factory=dict)
    _heads: frozenset | None = None
    _finder: ahocorasick.Automaton | None = None
    _alike: frozenset = frozenset()

    def _lookup(self, word: str) -> tuple[str, float] | None:
        for n in (len(word), *sorted(self.lengths, reverse=True)):
            if n <= len(word) and (weight := self.lexicon.get(word[:n] + ("$" if n == len(word) else ""))) is not None:
                return word[:n], weight
        return None

    def _telling(self, word: str) -> bool:
        """Whether a word of letters may be in the lexicon, stretched letters
        included; one look at its first four letters settles nearly all."""
        if self._heads is None:
            self._heads = frozenset(x for stem in self.lexicon for x in _stretched(stem.rstrip("$")[:4]))
        return word[:4] in self._heads

    def _disguised(self, word: str) -> bool:
        if not word.isalpha():
            return True
        return bool(_TRIPLE.search(word)) or (self._telling(word) and _RUN.search(word) is not None and not self._lookup(word))

    def restore(self, word: str) -> str:
        """The plain form of one token: marks at its ends go, and what is
        left is decoded if it looks disguised."""
        plain = word if word.isalpha() else word.strip(_MARKS)
        return restore_word(plain, self.chars) if plain and self._disguised(plain) else plain

    def _find_hidden(self, squeezed: str) -> list[int]:
        """Where lexicon entries may begin in a text without breaks, whose
        words start with a capital and whose lookalikes are one letter."""
        if self._finder is None:
            self._alike = frozenset(_RUN.sub(r"\1", stem.rstrip("$").translate(_ALIKE)) for stem in self.lexicon)
            self._finder = ahocorasick.Automaton()
            for head in {x.translate(_ALIKE) for stem in self.lexicon for x in _stretched(stem.rstrip("$")[:4])}:
                for rest in product(*[(ch, ch.upper()) for ch in head[1:]]):
                    self._finder.add_word(head[0].upper() + "".join(rest), len(head))
            self._finder.make_automaton()
        if not len(self._finder):
            return []
        longest = max(map(len, self._alike))
        found = []
        for end, size in self._finder.iter(squeezed):
            start, reach = end + 1 - size, 2 * longest
            tail = _RUN.sub(r"\1", squeezed[start : start + reach].lower())
            while len(tail) <= longest and start + reach < len(squeezed):  # many repeated letters
                reach *= 2
                tail = _RUN.sub(r"\1", squeezed[start : start + reach].lower())
            if any(tail[:n] in self._alike for n in range(3, longest + 1)):
                found.append(start)
        return found

    def hidden_words(self, low: str) -> Iterator[str]:
        """Restored words of the stretches of a lower-case text where a word of
        the lexicon may be spread over several pieces.

        A stretch takes in the short pieces around, as they decide whether the
        word is one: 'c l o s e r' holds no 'loser'.
        """
        words = _capital_words(low)
        starts = self._find_hidden("".join(words))
        if not starts:
            return
        pieces = low.translate(_MARKS_TO_BREAKS).split()
        ends = list(accumulate(map(len, words)))
        done = 0
        for start in sorted(starts):
            first = bisect_right(ends, start)
            if first < done:
                continue
            last, length = first + 1, len(pieces[first])
            while last < len(pieces) and (length < 4 or len(pieces[last]) <= _FRAGMENT):
                length += len(pieces[last])
                last += 1
            while first > done and len(pieces[first - 1]) <= _FRAGMENT:
                first -= 1
            done = last
            if last - first > 1:
                yield from restore_word(BREAK.join(pieces[first:last]), self.chars).split()

    def _weigh(self, word: str) -> tuple[str, float] | None:
        found = self._lookup(word) if word.isalpha() else None
        return found or self._lookup(self.restore(word))

    def evidence(self, text: str) -> float:
        """Summed weights of the different lexicon entries in the text."""
        low = text.lower()
        words = set(low.split())
        if len(self._memo) > 400_000:
            self._memo.clear()
        memo, hits = self._memo, dict(filter(None, map(self._lookup, self.hidden_words(low))))
        for word in words:
            if not word.isalpha():
                word = word.strip(_MARKS)
            if word.isalpha() and not self._telling(word):
                continue
            try:
                found = memo[word]
            except KeyError:
                found = self._weigh(word)
                if len(word) < 64:
                    memo[word] = found
            if found:
                hits[found[0]] = found[1]
        return sum(hits.values())

    def probability(self, evidence: float) -> float:
        return 1.0 / (1.0 + math.exp(-max(-30.0, min(30.0, self.slope * evidence + self.offset))))


def _fit_line(evidence: DataFrame) -> tuple[float, float]:
    """Logistic regression of ``y`` on ``x``, by Newton steps with a small
    ridge. Rows ``(x, y, n)`` count ``n`` times; each step is five sums over them."""
    w = np.array([0.0, 0.0])
    ridge = np.diag([1e-2, 1e-2])
    x, n = F.col("x"), F.col("n")
    for _ in range(30):
        line = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), x * float(w[0]) + float(w[1])))
        p = 1.0 / (1.0 + F.exp(-line))
        curve, miss = p * (1.0 - p) * n, (p - F.col("y")) * n
        xx, x1, one, gx, g1 = evidence.agg(*[F.sum(c) for c in (curve * x * x, curve * x, curve, miss * x, miss)]).first()
        step = np.linalg.solve(np.array([[xx, x1], [x1, one]]) + ridge, np.array([gx, g1]) + ridge @ w)
        w = w - step
        if np.abs(step).max() < 1e-12:
            break
    return float(w[0]), float(w[1])


def fit_toxicity(labelled: DataFrame, options: FitOptions = FitOptions()) -> ToxicityModel:
    """Learn from a DataFrame ``(text string, toxic int)`` of labelled rows.

    All of them are used. Rows with a null text or label teach nothing.
    Without any toxic row the model scores every text low.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("toxic").isNotNull()).select("text", "toxic")
    parts = F.split(F.lower("text"), _SPLIT_WORDS)
    # Copies of one document would make all its words look telling, so documents that share the
    # smallest hash of three successive words count once.
    def sketch(p: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(p) - 2, F.lit(1)))
        return F.array_min(F.transform(starts, lambda i: F.xxhash64(F.slice(p, i, 3))))

    rows = rows.withColumn("sketch", let(parts, sketch)).dropDuplicates(["toxic", "sketch"]).drop("sketch")
    scratch = Scratch(labelled.sparkSession)
    rows = scratch.keep(rows)
    words = rows.select("toxic", F.explode(F.array_distinct(parts)).alias("word"))
    # A letter n-gram has at most 27 ** order values, which bounds what the driver gets.
    typed = words.where(F.col("word").rlike("^[a-z]{1,30}$")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    padded = F.concat(F.lit(EDGE * (options.order - 1)), "word", F.lit(EDGE))
    grams = typed.select(
        "n", F.explode(F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substring(padded, i, F.lit(options.order)))).alias("gram")
    )
    counts: dict[str, float] = {}
    for gram, n in grams.groupBy("gram").agg(F.sum("n")).toLocalIterator():
        for start in range(options.order):
            history, letter = gram[start:-1], gram[-1]
            counts[history + letter] = counts.get(history + letter, 0.0) + n
            counts[history + "*"] = counts.get(history + "*", 0.0) + n

    sizes = {int(y): n for y, n in rows.groupBy(F.when(F.col("toxic") == 1, 1).otherwise(0).alias("y")).count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    stems = F.array(F.concat("word", F.lit("$")), *[F.when(F.length("word") > n, F.substring("word", 1, n)) for n in options.beginnings])
    if not toxic or not clean:
        return ToxicityModel({}, CharModel(options.order, counts), options.beginnings)
    seen = (
        words.where(F.length("word") >= 3)
        .select("toxic", F.explode(stems).alias("stem"))
        .where(F.col("stem").isNotNull())
        .groupBy("stem")
        .agg(F.sum(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("bad"), F.count(F.lit(1)).alias("all"))
    )
    odds = ((F.col("bad") + 0.1) / (toxic + 0.2)) / ((F.col("all") - F.col("bad") + 0.5) / (clean + 1.0))
    share = toxic / max(1, toxic + clean)
    good = F.col("all") - F.col("bad")
    surprise = 2 * (
        F.col("bad") * F.log(F.col("bad") / (F.col("all") * share))
        + F.when(good > 0, good * F.log(good / (F.col("all") * (1 - share)))).otherwise(0.0)
    )
    telling = (
        seen.where((F.col("bad") >= options.min_documents) & (surprise >= options.min_surprise))
        .select("stem", F.log(odds).alias("weight"))
        .where(F.col("weight") >= math.log(options.min_odds))
        .orderBy(F.desc("weight"), "stem")
        .limit(options.max_lexicon)
    )
    lexicon = {stem: weight for stem, weight in telling.collect()}
    model = ToxicityModel(lexicon, CharModel(options.order, counts), options.beginnings)
    found = score_evidence(rows, model).groupBy(F.col("__evidence").alias("x"), (F.col("toxic") == 1).cast("int").alias("y"))
    model.slope, model.offset = _fit_line(scratch.keep(found.agg(F.count(F.lit(1)).alias("n"))))
    return model


def score_evidence(df: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "__evidence") -> DataFrame:
    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.evidence(t) if t else 0.0 for t in texts], dtype="float64")

    return df.withColumn(name, weigh(F.col(text_col)))


def score_toxicity(df: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``df`` with ``score`` (0 to 1, higher: likelier toxic) and
    ``predicted`` (1 from a score of 0.5 on).

    Null and empty texts hold no evidence and get the model's base score.
    Columns of these two names in ``df`` are replaced; rows are neither
    dropped nor merged.
    """
    line = F.lit(model.slope) * F.col("score") + F.lit(model.offset)
    scored = score_evidence(df, model, text_col, "score").withColumn("score", 1.0 / (1.0 + F.exp(-line)))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def labelled_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(text, toxic)`` of all labelled documents that are not held out.

    Labels grow with the corpus, so they are not broadcast; texts without a
    label mostly stay where they are.
    """
    chosen = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id")).select("doc_id", "toxic")
    texts = maybe_in(documents.select("doc_id", "text"), F.col("doc_id"), chosen, F.col("doc_id"))
    return texts.join(chosen.hint("merge"), "doc_id").select("text", "toxic")


def held_out(doc_id: str) -> Column:
    """Whether a document is kept out of learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the documents in ``labels``
    that are not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_toxicity(labelled_rows(documents, spark.read.parquet(f"{data_dir}/labels.parquet")))
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
