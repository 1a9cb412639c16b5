"""Words that occur together more often than apart: collocations per language.

Every word starts one window: itself and the words that follow it in the same
piece of text, padded at the piece's end. Only these longest windows are
counted from the text. A phrase of fewer words is a prefix of windows, so
Spark's ROLLUP gives its count as the sum over all that can follow, and no text
is cut into shorter phrases again.

A word is counted by a 64-bit hash of its language and spelling, which keeps
the shuffled windows small. Two of n words share one with a chance of n² in
2⁶⁵. Spellings are looked up at the end, for the phrases that are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescrub.scratch import Scratch

UNKNOWN_LANGUAGE = "und"
PIECE_ENDS = r"[.,;:!?\n-\r]+"
_MARK = "."  # stands for the end of a piece; never part of a word
_CHUNK_BYTES = 8 << 20  # of text counted together before counts go to Spark
_OUT_ROWS = 1 << 16


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            held.append(batch.slice(start, 1000))
            size += pc.sum(pc.binary_length(held[-1]["text"])).as_py()
            if size >= _CHUNK_BYTES:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _words(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """Each word's place in a list of the chunk's different words, -1 for ends
    of pieces; then hashes, languages and spellings of those."""
    text = pc.replace_substring_regex(pc.ascii_lower(chunk["text"].combine_chunks()), PIECE_ENDS, f" {_MARK} ")
    text = pc.replace_substring(pc.binary_join_element_wise(text, _MARK, " "), "\t", " ")
    split = pc.split_pattern(text.cast(pa.large_string()), " ")
    langs = chunk["lang"].combine_chunks().dictionary_encode()
    lang_of = np.repeat(langs.indices.to_numpy(), np.diff(split.offsets.to_numpy()))
    tokens = split.flatten()
    filled = pc.not_equal(tokens, "")
    encoded = tokens.filter(filled).dictionary_encode()
    spelled, code = encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
    ends = code == pc.index(spelled, _MARK).as_py()
    different, place = np.unique(lang_of[filled.to_numpy(zero_copy_only=False)] * len(spelled) + code, return_inverse=True)
    lang, word = different // len(spelled), different % len(spelled)
    word_hash = np.array([xxhash.xxh3_64_intdigest(w) for w in spelled.to_pylist()], np.uint64)
    lang_hash = np.array([xxhash.xxh3_64_intdigest(x, 1) for x in langs.dictionary.to_pylist()], np.uint64)
    mixed = (word_hash[word] ^ lang_hash[lang]) * np.uint64(0x9E3779B97F4A7C15)
    hashes = np.maximum(mixed ^ (mixed >> np.uint64(32)), np.uint64(1)).view(np.int64)
    return np.where(ends, -1, place), hashes, langs.dictionary.take(pa.array(lang)), spelled.take(pa.array(word))


def _emit(columns: dict[str, pa.Array]) -> Iterator[pa.RecordBatch]:
    batch = pa.RecordBatch.from_pydict(columns)
    for start in range(0, batch.num_rows, _OUT_ROWS):
        yield batch.slice(start, _OUT_ROWS)


def _windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Counts of ``w0, w1, ...``: every word with those that follow it, 0 where the piece has ended."""
    for chunk in _chunks(batches):
        place, hashes, _, _ = _words(chunk)
        following = np.append(place, np.full(size, -1)) + 1
        starts = np.flatnonzero(place >= 0)
        columns, inside = [], np.ones(len(starts), bool)
        for k in range(size):
            columns.append(np.where(inside, following[starts + k], 0))
            inside &= columns[-1] > 0
        # Windows are told apart column by column, so that numbers stay small.
        width, known, key = len(hashes) + 1, [], columns[0]
        for column in columns[1:]:
            values, key = np.unique(key, return_inverse=True)
            known.append(values)
            key = key * width + column
        key, count = np.unique(key, return_counts=True)
        decoded = []
        for values in reversed(known):
            decoded.append(key % width)
            key = values[key // width]
        decoded.append(key)
        padded = np.append(0, hashes)
        yield from _emit({f"w{k}": pa.array(padded[c]) for k, c in enumerate(reversed(decoded))} | {"n": pa.array(count)})


def _spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _chunks(batches):
        _, hashes, lang, word = _words(chunk)
        yield from _emit({"w0": pa.array(hashes), "lang": lang.cast(pa.string()), "text": word.cast(pa.string())})


def _phrases(texts: DataFrame, size: int, least: int) -> DataFrame:
    """``(words, a)``: every single word, and every phrase of up to ``size``
    words that occurs ``least`` times; words as hashes."""
    names = [f"w{k}" for k in range(size)]
    schema = ", ".join(f"{c} long" for c in (*names, "n"))
    # All windows that start with the same two words meet in one task, so counts of longer phrases need no other shuffle.
    together = texts.mapInArrow(partial(_windows, size=size), schema).repartition(*names[:2])
    longest = together.groupBy(*names).agg(F.sum("n").alias("a"))
    # Rare phrases end where they become rare, as if the piece did. Their prefixes keep all counts, and few rows are left.
    counts = {c: F.sum("a").over(Window.partitionBy(*names[: k + 1])) for k, c in enumerate(names[:-1]) if k} | {names[-1]: F.col("a")}
    counted = longest.select("*", *[n.alias(f"{c}_n") for c, n in counts.items()])
    cut = counted.select("w0", *[F.when(F.col(f"{c}_n") >= least, F.col(c)).otherwise(0).alias(c) for c in counts], "a")
    prefixes = cut.rollup(*names).agg(F.sum("a").alias("a"))
    # What a row has kept is a phrase unless it runs over an end.
    return prefixes.where(F.coalesce(*reversed(names)) != 0).select(F.array_compact(F.array(*names)).alias("words"), "a")


def collocations(
    df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_words: int = 3,
    min_count: int = 10,
    cover_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top``
    phrases of two to ``max_words`` words that belong together.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts it is cut into, and
    ``n`` all words of the language. ``score`` is a² / (l r) in millionths,
    rounded down, for the cut where it is least (the first of equal ones). A
    phrase is left out if a longer one that holds it, and occurs at least
    ``min_count`` times too, makes up ``cover_percent`` of its occurrences.

    Letters A to Z are lower-cased; words are parted by spaces and tabs, and
    phrases never run over ``. , ; : ! ?`` or line ends. Null texts have no
    words, and a null language is ``und``. Repeated rows count each time.
    Equal scores are ranked by count, then by the phrase's bytes.
    """
    if max_words < 2:
        raise ValueError("a collocation has two words at least")
    scratch = Scratch(df.sparkSession)
    texts = df.select(F.coalesce(lang_col, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).alias("text")).where(F.col("text") != "")
    counted = scratch.keep(_phrases(texts, max_words, min_count))
    spelled = texts.mapInArrow(_spellings, "w0 long, lang string, text string").distinct()
    single = counted.where(F.size("words") == 1).withColumn("w0", F.get("words", F.lit(0)))
    words = scratch.keep(single.join(spelled, "w0").select("words", "lang", "text", "a"))
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    by_size = {1: words.where(F.col("a") >= min_count)}
    scored = []
    for size in range(2, max_words + 1):
        phrases, cuts, spelling = counted.where(F.size("words") == size), [], []
        for k in range(1, size):
            first = by_size[k].select(F.col("words").alias("__first"), F.col("a").alias(f"l{k}"), F.col("lang").alias("__lang"), F.col("text").alias("__l"))
            rest = by_size[size - k].select(F.col("words").alias("__rest"), F.col("a").alias(f"r{k}"), F.col("text").alias("__r"))
            joined = phrases.join(first, F.slice("words", 1, k) == F.col("__first")).join(rest, F.slice("words", k + 1, size) == F.col("__rest"))
            cuts += [f"l{k}", f"r{k}"]
            phrases = joined.select("words", "a", *cuts, *(spelling or [F.col("__lang").alias("lang"), F.concat_ws(" ", "__l", "__r").alias("text")]))
            spelling = ["lang", "text"]
        by_size[size] = scratch.keep(phrases)
        a, parts = F.col("a").cast("decimal(19,0)"), []
        for k in range(1, size):
            score = F.call_function("div", a * a * F.lit(1_000_000), F.col(f"l{k}").cast("decimal(19,0)") * F.col(f"r{k}").cast("decimal(19,0)"))
            parts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
        scored.append(by_size[size].select("words", "a", "lang", "text", F.array_min(F.array(*parts)).alias("cut")))
    kept = scored[-1]
    for size in range(2, max_words):
        longer = by_size[size + 1].select(F.explode(F.array(F.slice("words", 1, size), F.slice("words", 2, size))).alias("words"), F.col("a").alias("longer"))
        cover = longer.groupBy("words").agg(F.max("longer").alias("longer"))
        free = scored[size - 2].join(cover, "words", "left").where(F.coalesce(100 * F.col("longer") < cover_percent * F.col("a"), F.lit(True)))
        kept = kept.unionByName(free.drop("longer"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "text")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words of every language."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
