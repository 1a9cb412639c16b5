"""Scoring documents by the difference of two language models.

A target model is counted over documents of the wanted kind, a background
model over all documents. Both are word-pair models that back off to single
words, with the same smoothing and over one shared vocabulary, so their losses
can be compared word by word (Moore and Lewis, "Intelligent Selection of
Language Model Training Data", 2010).

Every word and every pair has its own counts, however rare. They grow with the
corpus, so they stay in Spark. Words are counted first, and the most frequent
ones, at most ``1 / COMMON_SHARE``, are sent to the tasks. Then every pair goes
once to the bucket of its rare word, or of the pair if both words are frequent.
There all that its loss depends on comes together, and only sums per document
go back. A pair of two rare words meets the counts of the second in a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tablescrub.operators.prefilter import maybe_in
from tablescrub.scratch import Scratch

COMMON_SHARE = 1e-6
PAIR_WEIGHT = 0.6
STRENGTH = 10.0  # how many words' worth of single-word chances a pair's chance starts from
START = 0  # stands before the first word of a text
_FLUSH = 1_000_000  # words, and
_FLUSH_TEXTS = 30_000  # texts that a task holds at a time
_BUCKET = 4_000_000  # about how many pairs meet in a bucket
_LEAST_BUCKETS = 64
_LOOK_AT = 4_000  # texts that tell which pairs are counted along with the words
_OFTEN = 20  # times that such a pair occurs in them
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Which words of a pair are rare.
_NEITHER, _SECOND, _FIRST, _BOTH = range(4)
# What a text is counted for.
_NOTHING, _EVERY, _TARGET = range(3)


def word_hashes(text: str | None, known: dict[str, int]) -> np.ndarray:
    """A hash for each lower-case word of a text; ``known`` caches them."""
    words = text.lower().split() if text else []
    if len(known) > 300_000:
        known.clear()
    for word in set(words).difference(known):
        known[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def _codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first * _MIX + second


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Many texts at a time: what the first column has of each, which text each
    word is in, the word before it and the word."""
    known: dict[str, int] = {}
    ids: list = []
    held: list[np.ndarray] = []
    size = 0

    def joined() -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, held), np.int64, len(held))
        second = np.concatenate(held)
        first = np.append(np.uint64(START), second[:-1])[: len(second)]
        first[(np.cumsum(lengths) - lengths)[lengths > 0]] = START
        return ids, np.repeat(np.arange(len(held)), lengths), first, second

    for batch in batches:
        for own, text in zip(batch.column(0), batch.column(column)):
            ids.append(own)
            held.append(word_hashes(text.as_py(), known))
            size += len(held[-1])
            if size > _FLUSH or len(held) == _FLUSH_TEXTS:
                yield joined()
                ids, held, size = [], [], 0
    if held:
        yield joined()


def _find(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Places of values in a sorted array, -1 for those that are not in it."""
    if not len(among):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return np.where(among[at] == values, at, -1)


def _count(df: DataFrame, text_col: str, pairs: np.ndarray | None) -> DataFrame:
    """``(pair, first, second, n)``: how often each word occurs, and each of
    the given pairs, or every pair if None; tasks add up before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, first, second in _texts(batches, 0):
            codes = _codes(first, second)
            wanted = np.ones(len(codes), bool) if pairs is None else _find(codes, pairs) >= 0
            _, at, n = np.unique(codes[wanted], return_index=True, return_counts=True)
            words, many = np.unique(second, return_counts=True)
            columns = (
                np.repeat([True, False], [len(at), len(words)]),
                np.append(first[wanted][at], np.zeros(len(words), np.uint64)).view(np.int64),
                np.append(second[wanted][at], words).view(np.int64),
                np.append(n, many),
            )
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["pair", "first", "second", "n"])

    return df.select(text_col).mapInArrow(run, "pair boolean, first long, second long, n long")


@dataclass
class Models:
    """What both models are counted over, with the counts of words and of some
    frequent pairs under the target and the background."""

    target: DataFrame
    background: DataFrame
    text_col: str
    words: DataFrame  # word, target, every
    pairs: DataFrame  # first, second, target, every
    totals: tuple[int, int, int]  # target words, background words, different words


def fit_models(target: DataFrame, background: DataFrame, text_col: str = "text") -> Models:
    """Count both models. Without any target text the two are equal."""
    scratch = Scratch(background.sparkSession)
    # Which pairs are counted here changes no result; it spares the most frequent ones the shuffle.
    some = background.select(text_col).sample(min(1.0, _LOOK_AT / max(1, background.count())), 1)
    often = _count(some, text_col, None).where("pair").groupBy("first", "second").agg(F.sum("n").alias("n")).where(F.col("n") >= _OFTEN).toPandas()
    pairs = np.sort(_codes(*(often[c].to_numpy(np.int64).view(np.uint64) for c in ("first", "second"))))
    none = F.lit(0).cast("long")
    wanted = _count(target, text_col, pairs).select("pair", "first", "second", F.col("n").alias("target"), none.alias("every"))
    every = _count(background, text_col, pairs).select("pair", "first", "second", none.alias("target"), F.col("n").alias("every"))
    counts = scratch.keep(wanted.unionByName(every).groupBy("pair", "first", "second").agg(F.sum("target").alias("target"), F.sum("every").alias("every")))
    totals = counts.where(~F.col("pair")).agg(F.sum("target"), F.sum("every"), F.count(F.lit(1))).first()
    if not totals[0]:
        target, counts = background, counts.withColumn("target", F.col("every"))
    words = counts.where(~F.col("pair")).select(F.col("second").alias("word"), "target", "every")
    return Models(target, background, text_col, words, counts.where("pair").drop("pair"), (totals[0] or totals[1] or 0, totals[1] or 0, totals[2]))


def _chance(pair, first, second, total: int, different: int):
    """Chance of a word after another one, from the counts of the pair and of
    both words, as columns or arrays."""
    word = _word_chance(second, total, different)
    return (1 - PAIR_WEIGHT) * word + PAIR_WEIGHT * ((pair + STRENGTH * word) / (first + STRENGTH))


def _word_chance(word, total: int, different: int):
    # A start, so that every word, and any unknown one, has some chance under both models.
    return (word + 1.0) / (total + different + 1.0)


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Sorted or small numbers by their first bytes, second bytes and so on,
    which compresses far better than number by number."""
    return pa.array([part.view(np.uint8).reshape(-1, 8).T.tobytes() for part in np.split(values, ends[:-1])], pa.binary())


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    parts = [np.frombuffer(part.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for part in column]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _dealer(kind: str, side: int, asked: bool, sent, buckets: int) -> tuple[Callable, str]:
    """A function for ``mapInArrow`` over ``(id, text)`` that deals pairs out to
    buckets, with its schema. If ``asked``, documents are to be scored: their
    pairs say where they are from, and what is known here is summed up."""
    names = ["bucket", "rare", "side", "base", "key", "other", "docs", "ids", "words", "sums"]
    types = ["long", "int", "int", "long", "binary", "binary", "array<short>", f"array<{kind}>", "array<long>", "array<double>"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, _, word_losses, pairs, pair_losses = sent.value
        base = TaskContext.get().partitionId() << 33
        for ids, docs, first, second in _texts(batches, 1):
            place = _find(second, common)
            before = np.append(-1, place[:-1])[: len(place)]
            begins = first == START
            before[begins] = len(common)
            if asked:
                pair = _find(_codes(first, second), pairs)
                losses = np.where((pair >= 0)[:, None], pair_losses[pair], word_losses[place])
                here = (pair >= 0) | (begins & (place >= 0))
                sums = [np.bincount(docs[here], losses[here, k], len(ids)) for k in (0, 1)]
                row = [[xxhash.xxh64_intdigest(str(base)) % buckets], [_NEITHER], [_NOTHING], [base], [b""], [b""], [[]]]
                arrays = [pa.array(c, t) for c, t in zip(row, [pa.int64(), pa.int32(), pa.int32(), pa.int64(), *[pa.binary()] * 2, pa.list_(pa.int16())])]
                own = pa.array([i.as_py() for i in ids], ids[0].type)
                lengths = np.bincount(docs, minlength=len(ids))
                arrays += [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in (own, pa.array(lengths), pa.array(np.concatenate(sums), pa.float64()))]
                yield pa.RecordBatch.from_arrays(arrays, names)
            else:
                # Pairs that were counted with the words are not asked for.
                here = (_find(_codes(first, second), pairs) >= 0) | (begins & (place >= 0))
            for rare in (_NEITHER, _SECOND, _FIRST, _BOTH):
                at = np.flatnonzero(~here & ((before < 0) == (rare in (_FIRST, _BOTH))) & ((place < 0) == (rare in (_SECOND, _BOTH))))
                if not len(at):
                    continue
                if rare == _NEITHER:
                    key = before[at] << 32 | place[at]
                    to = ((key.astype(np.uint64) * _MIX) >> np.uint64(33)).astype(np.int64) % buckets
                else:
                    key = (second if rare == _SECOND else first)[at].view(np.int64)
                    to = key % buckets
                other = {_NEITHER: at[:0], _SECOND: before[at], _FIRST: place[at], _BOTH: second[at].view(np.int64)}[rare]
                order = np.lexsort((key, to))
                ends = np.append(np.flatnonzero(np.diff(to[order])) + 1, len(order))
                n = len(ends)
                arrays = [pa.array(to[order][ends - 1]), pa.array(np.full(n, rare, np.int32)), pa.array(np.full(n, side, np.int32)), pa.array(np.full(n, base))]
                arrays += [_packed(key[order], ends), _packed(other[order], ends) if len(other) else pa.array([b""] * n, pa.binary())]
                texts = pa.array(docs[at][order] if asked else [], pa.int16())
                arrays.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends) if asked else np.zeros(n + 1), pa.int32()), texts))
                arrays += [pa.nulls(n, pa.list_(t)) for t in (ids[0].type if asked else pa.int64(), pa.int64(), pa.float64())]
                yield pa.RecordBatch.from_arrays(arrays, names)
            base += len(ids)

    return run, ", ".join(f"{n} {t}" for n, t in zip(names, types))


def _meeting(sent, totals: tuple[int, int, int], equal: bool, id_type: pa.DataType) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that scores the pairs of a bucket, given the counts of its
    rare words. Pairs of two rare words are passed on with what is known."""
    names = ["row", "id", "words", "target_loss", "background_loss", "second", "pair_target", "pair_every", "first_target", "first_every"]

    def rows_of(row: np.ndarray, **columns) -> pa.Table:
        types = [pa.int64(), id_type, pa.int64(), pa.float64(), pa.float64(), *[pa.int64()] * 5]
        return pa.table([pa.array(row, t) if n == "row" else pa.array(columns[n], t) if n in columns else pa.nulls(len(row), t) for n, t in zip(names, types)], names)

    def meet(dealt: pa.Table, words: pa.Table) -> pa.Table:
        _, counts, _, _, _ = sent.value
        order = np.argsort(own := words.column("word").to_numpy())
        own, rare_counts = own[order], np.stack([np.append(words.column(c).to_numpy()[order], 0) for c in ("target", "every")], axis=1)
        found = [rows_of(np.zeros(0, np.int64))]
        whole = dealt.filter(pa.compute.is_valid(dealt.column("ids")))
        for base, ids, lengths, sums in zip(*(whole.column(c) for c in ("base", "ids", "words", "sums"))):
            both = sums.values.to_numpy().reshape(2, -1)
            found.append(rows_of(base.as_py() + np.arange(both.shape[1]), id=ids.values, words=lengths.values, target_loss=both[0], background_loss=both[1]))
        dealt = dealt.filter(pa.compute.is_null(dealt.column("ids")))
        for rare in (_NEITHER, _SECOND, _FIRST, _BOTH):
            part = dealt.filter(pa.compute.equal(dealt.column("rare"), rare))
            key, other = _unpacked(part.column("key")), _unpacked(part.column("other"))
            many = pa.compute.binary_length(part.column("key")).to_numpy() // 8
            side = np.repeat(part.column("side").to_numpy(), many)
            asked = np.repeat(pa.compute.list_value_length(part.column("docs")).to_numpy() > 0, many)
            if not asked.any():
                continue
            code = key if rare == _NEITHER else _codes(key.view(np.uint64), other.view(np.uint64))
            _, pair = np.unique(code, return_inverse=True)
            every = np.bincount(pair[side == _EVERY], minlength=pair.max() + 1)
            pair_counts = np.stack([every if equal else np.bincount(pair[side == _TARGET], minlength=len(every)), every], axis=1)[pair[asked]]
            row = np.repeat(part.column("base").to_numpy(), many)[asked] + pa.compute.list_flatten(part.column("docs")).to_numpy()
            key, other = key[asked], other[asked] if len(other) else other
            if rare == _NEITHER:
                first, second = counts[key >> 32], counts[key & 0xFFFFFFFF]
            else:
                first, second = rare_counts[_find(key, own)], counts[other] if rare != _BOTH else None
                if rare == _SECOND:
                    first, second = second, first
            if rare == _BOTH:
                found.append(rows_of(row, second=other, pair_target=pair_counts[:, 0], pair_every=pair_counts[:, 1], first_target=first[:, 0], first_every=first[:, 1]))
                continue
            begins = (other if rare == _SECOND else key >> 32) == len(counts) - 1 if rare != _FIRST else np.zeros(len(key), bool)
            losses = [
                -np.log(np.where(begins, _word_chance(second[:, k], total, totals[2]), _chance(pair_counts[:, k], first[:, k], second[:, k], total, totals[2])))
                for k, total in enumerate(totals[:2])
            ]
            docs, at = np.unique(row, return_inverse=True)
            found.append(rows_of(docs, target_loss=np.bincount(at, losses[0]), background_loss=np.bincount(at, losses[1])))
        return pa.concat_tables(found)

    return meet


def score_difference(df: DataFrame, models: Models, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, words, target_loss, background_loss, difference)`` for every
    row, with mean losses per word; a negative difference means the text is
    more like the target. Null and empty texts have no words and losses of 0."""
    spark, totals = df.sparkSession, models.totals
    least = max(1.0, totals[1] * COMMON_SHARE)
    frequent = models.words.where(F.col("every") >= least).toPandas()
    common = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(common)
    common = common[order]
    # The last row stands for the start of a text.
    counts = np.append(frequent[["target", "every"]].to_numpy(np.int64)[order], [[0, 0]], axis=0)
    pairs = models.pairs.toPandas()
    first, second = (pairs[c].to_numpy(np.int64).view(np.uint64) for c in ("first", "second"))
    places = _find(first, common), _find(second, common)
    usable = (places[0] >= 0) & (places[1] >= 0)
    codes = _codes(first, second)[usable]
    order = np.argsort(codes)
    seen, before, after = (c[usable][order] for c in (pairs[["target", "every"]].to_numpy(np.int64), counts[places[0]], counts[places[1]]))
    word_losses = np.stack([-np.log(_word_chance(counts[:, k], totals[k], totals[2])) for k in (0, 1)], axis=1)
    pair_losses = np.stack([-np.log(_chance(seen[:, k], before[:, k], after[:, k], totals[k], totals[2])) for k in (0, 1)], axis=1)
    sent = spark.sparkContext.broadcast((common, counts, word_losses, codes[order], np.append(pair_losses, [[0.0, 0.0]], axis=0)))

    buckets = max(_LEAST_BUCKETS, totals[1] // _BUCKET)
    kind = df.schema[id_col].dataType.simpleString()
    own, equal = df is models.background and text_col == models.text_col, models.target is models.background
    run, schema = _dealer(kind, _EVERY if own else _NOTHING, True, sent, buckets)
    dealt = df.select(id_col, text_col).mapInArrow(run, schema)
    for side, counted in ((_EVERY, None if own else models.background), (_TARGET, None if equal else models.target)):
        if counted is not None:
            run, schema = _dealer("long", side, False, sent, buckets)
            plain = counted.select(F.lit(0).cast("long").alias("id"), models.text_col).mapInArrow(run, schema)
            dealt = dealt.unionByName(plain.withColumn("ids", F.lit(None).cast(f"array<{kind}>")))
    rare = models.words.where(F.col("every") < least).withColumn("bucket", F.pmod("word", F.lit(buckets)))
    meet = _meeting(sent, totals, equal, to_arrow_type(df.schema[id_col].dataType))
    schema = f"row long, id {kind}, words long, target_loss double, background_loss double, second long, pair_target long, pair_every long, first_target long, first_every long"
    found = Scratch(spark).keep(dealt.groupBy("bucket").cogroup(rare.groupBy("bucket")).applyInArrow(meet, schema))

    def loss(side: str, total: int):
        return -F.log(_chance(F.col(f"pair_{side}"), F.col(f"first_{side}"), F.coalesce(side, F.lit(0)), total, totals[2]))

    late = found.where("second is not null").join(rare.select(F.col("word").alias("second"), "target", "every"), "second", "left")
    late = late.select("row", "id", "words", loss("target", totals[0]).alias("target_loss"), loss("every", totals[1]).alias("background_loss"))
    summed = found.where("second is null").select(*late.columns).unionByName(late).groupBy("row")
    many = F.greatest(F.sum("words"), F.lit(1))
    scored = summed.agg(
        F.max("id").alias(id_col), F.sum("words").alias("words"), *[(F.sum(c) / many).alias(c) for c in ("target_loss", "background_loss")]
    )
    return scored.drop("row").withColumn("difference", F.col("target_loss") - F.col("background_loss"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document reads like those of good quality than like
    the corpus as a whole."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1").select("doc_id").distinct()
    target = maybe_in(documents, F.col("doc_id"), good, F.col("doc_id")).join(good, "doc_id")
    # Kept, as these texts are counted twice.
    return score_difference(documents, fit_models(Scratch(spark).keep(target.select("text")), documents))
