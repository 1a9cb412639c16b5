"""Passages that repeat across documents.

Every paragraph, which is a line of at least ``SHINGLE_WORDS`` words, is a
passage. For repeats that cross line breaks, texts are also cut into windows of
``WINDOW_WORDS`` words whose starts depend on the words alone: in every stretch
of ``_STRIDE`` places, the one with the smallest hash. A repeated stretch of 50
words thus always holds a window that starts at the same word in every
document, wherever line breaks fall. Passages get MinHash values in bands, as
many as the wanted recall needs. Those that share a band are verified by the
exact Jaccard similarity of all their five-word shingles, and linked passages
form one group. Passages of one text are compared where the text is read, as
neighbours often share a band; only what different texts may share is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.operators.components import connected_components
from tablescrub.operators.prefilter import maybe_in
from tablescrub.scratch import Scratch

SHINGLE_WORDS = 5
WINDOW_WORDS = 24
MIN_SIMILARITY = 0.8
_SHINGLES = WINDOW_WORDS - SHINGLE_WORDS + 1
_STRIDE = 50 - WINDOW_WORDS + 1
_ROWS = 2  # MinHash values in a band
_FEW = 16  # passages of one text in a band that are compared where the text is read
_BLOCK = 1024  # different passages of one band compared in one go
_BLOCK_SHINGLES = 1_000_000  # and about how many shingles they may have
_MIX, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def bands_for(recall: float, similarity: float = MIN_SIMILARITY, rows: int = _ROWS) -> int:
    """Fewest bands that let pairs of this similarity meet with this chance."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


BANDS = bands_for(0.98)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return (x ^ (x >> np.uint64(29))) * _MIX


class _Hashes(dict):
    """Hashes of words, worked out once each."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of the ``width`` values from each place on is, the
    first one if several are equal."""
    found, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        one, other = found[:-step], found[step:]
        found, reach = np.where(values[one] <= values[other], one, other), reach + step
    return found


def passages(texts: list[str | None], known: _Hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which text each passage is from, its first word, counted over all texts,
    and how many shingles it has; then the hashes of the shingles that start at
    each word of all texts, and where each text begins.

    A text shorter than a window is one window; one shorter than a shingle has
    no passages.
    """
    if len(known) > 300_000:
        known.clear()
    cut = [text.lower().encode("utf-8", "replace").split(b"\n") if text else [] for text in texts]
    lines = [line.split() for own in cut for line in own]
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    line_text = np.repeat(np.arange(len(cut)), [len(own) for own in cut])
    words = np.bincount(line_text, lengths, len(cut)).astype(np.int64)
    begins = np.cumsum(words) - words
    total = int(words.sum())
    hashes = np.zeros(total + _STRIDE, np.uint64)
    hashes[:total] = np.fromiter(map(known.__getitem__, chain.from_iterable(lines)), np.uint64, total)
    shingles = hashes[: total + 1]
    for k in range(1, SHINGLE_WORDS):
        shingles = _scramble(shingles) + hashes[k : total + 1 + k]
    shingles = _scramble(shingles)[:total]
    text_of = np.repeat(np.arange(len(cut)), words)
    count = words - SHINGLE_WORDS + 1
    last = np.maximum(0, count - _SHINGLES)
    place = np.arange(total) - begins[text_of]
    # Places where no window may start are never the smallest.
    values = np.full(total + _STRIDE, np.iinfo(np.uint64).max)
    values[:total] = np.where(place <= last[text_of], shingles, values[:total])
    windows = _lowest(values, _STRIDE)[:total][(place <= (last - _STRIDE + 1)[text_of])]
    few = np.flatnonzero((count > 0) & (last < _STRIDE - 1))
    windows = np.unique(np.append(windows, [begins[k] + values[begins[k] : begins[k] + last[k] + 1].argmin() for k in few]).astype(np.int64))
    long_enough = lengths >= SHINGLE_WORDS
    starts = np.concatenate([windows, (np.cumsum(lengths) - lengths)[long_enough]])
    sizes = np.concatenate([np.minimum(count, _SHINGLES)[text_of[windows]], lengths[long_enough] - SHINGLE_WORDS + 1])
    # A line can be a window as well.
    different = np.unique(starts << 32 | sizes)
    starts = different >> 32
    return text_of[starts], starts, different & 0xFFFFFFFF, shingles, begins


def band_values(shingles: np.ndarray, at: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One number per passage and band; equal shingle sets get equal ones.
    ``at`` has the places of all passages' shingles, ``firsts`` where in it
    each passage begins."""
    found = []
    for band in range(BANDS):
        value = np.full(len(firsts), band, np.uint64)
        for row in range(_ROWS):
            salt = _scramble(np.full(1, 1 + band * _ROWS + row, np.uint64))
            value = _scramble(value ^ np.minimum.reduceat(_scramble(shingles ^ salt)[at], firsts))
        found.append(value)
    return np.stack(found, axis=1).view(np.int64)


def _identity(shingles: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    place = (np.arange(len(shingles)) - np.repeat(firsts, sizes)).astype(np.uint64)
    sums = np.add.reduceat(_scramble(shingles + place * _MIX), firsts)
    return _scramble(sums + sizes.astype(np.uint64)).view(np.int64)


def _in_text(identities: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal ones in the same text."""
    return _scramble(identities.view(np.uint64) ^ (texts.astype(np.uint64) * _MIX))


def _close(links: np.ndarray, texts: np.ndarray, starts: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Which of the pairs of passages, each from one text, are similar enough."""
    low, high = links
    # Where no shingle comes twice in a text, places tell what two passages share.
    ends = starts + sizes
    both = np.maximum(0, np.minimum(ends[low], ends[high]) - np.maximum(starts[low], starts[high]))
    total = sizes[low] + sizes[high]
    text_of = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(shingles))))
    codes = _in_text(shingles, text_of)
    order = np.argsort(codes)
    again = np.zeros(len(begins), bool)
    again[text_of[order[1:][np.diff(codes[order]) == 0]]] = True
    sets: dict[int, frozenset] = {}
    for k in np.flatnonzero(again[texts[low]]):
        for one in (low[k], high[k]):
            if one not in sets:
                sets[one] = frozenset(shingles[starts[one] : ends[one]].tolist())
        own, other = sets[low[k]], sets[high[k]]
        both[k], total[k] = len(own & other), len(own) + len(other)
    return both >= MIN_SIMILARITY * (total - both)


def _within(texts: np.ndarray, identities: np.ndarray, bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different passages of one text that share a band, and for each
    passage and band a mark of all the text's passages in that band.

    Bands in which a text has more than ``_FEW`` passages give no pairs; there
    each passage has its own mark.
    """
    _, one, same = np.unique(_in_text(identities, texts), return_index=True, return_inverse=True)
    codes = _in_text(bands[one], texts[one, None]).ravel()
    order = np.argsort(codes)
    begins = np.flatnonzero(np.append(True, np.diff(codes[order]) != 0))
    counts = np.diff(np.append(begins, len(order)))
    own = identities[one][order // BANDS]
    few = np.repeat(counts <= _FEW, counts)
    marks = np.empty(len(order), np.int64)
    marks[order] = np.where(few, np.repeat(np.bitwise_xor.reduceat(own, begins), counts), own)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(order)) - 1  # others to come in the band
    pairs = [np.zeros((2, 0), np.int64)]
    for step in range(1, _FEW):
        at = np.flatnonzero(few & (left >= step))
        if not len(at):
            break
        pairs.append(np.sort(np.stack([order[at], order[at + step]]) // BANDS, axis=0))
    low, high = np.concatenate(pairs, axis=1)
    different = np.unique(low * len(one) + high)
    return one[np.stack([different // len(one), different % len(one)])], marks.reshape(-1, BANDS)[same]


def _cut(df: DataFrame, id_col: str, text_col: str, wanted_col: str | None = None) -> DataFrame:
    """All passages, with their bands, the marks of the bands (0 for a passage
    alone in it) and similar ones of the same text; or only the passages that
    ``wanted_col`` lists for their text, with their shingles."""
    if wanted_col:
        taken, schema = [id_col, text_col, wanted_col], "__p long, __shingles array<long>"
    else:
        kind = df.schema[id_col].dataType.simpleString()
        longs = [f"__b{i}" for i in range(BANDS)] + [f"__m{i}" for i in range(BANDS)]
        taken = [id_col, text_col]
        schema = ", ".join([f"__id {kind}, __start int, __size int, __p long, __near array<long>", *(f"{name} long" for name in longs)])
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Hashes()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rows, starts, sizes, shingles, begins = passages(batch.column(1).to_pylist(), known)
                if not len(rows):
                    continue
                ends = np.cumsum(sizes)
                firsts = ends - sizes
                at = np.repeat(starts - firsts, sizes) + np.arange(ends[-1])
                flat = shingles[at]
                identities = _identity(flat, firsts, sizes)
                if wanted_col:
                    wanted = batch.column(2)
                    listed = np.repeat(np.arange(len(wanted)), pa.compute.list_value_length(wanted).to_numpy())
                    asked = np.isin(_in_text(identities, rows), _in_text(wanted.flatten().to_numpy(), listed))
                    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes[asked])), pa.int32()), pa.array(flat[np.repeat(asked, sizes)].view(np.int64)))
                    yield pa.RecordBatch.from_arrays([pa.array(identities[asked]), lists], names)
                    continue
                bands = band_values(shingles, at, firsts)
                links, marks = _within(rows, identities, bands)
                low, high = links[:, _close(links, rows, starts, sizes, shingles, begins)]
                order = np.argsort(low)
                near = np.append(0, np.cumsum(np.bincount(low, minlength=len(rows))))
                columns = [batch.column(0).take(pa.array(rows)), pa.array(starts - begins[rows], pa.int32()), pa.array(sizes, pa.int32()), pa.array(identities)]
                columns.append(pa.ListArray.from_arrays(pa.array(near, pa.int32()), pa.array(identities[high[order]])))
                columns += [pa.array(np.ascontiguousarray(c)) for c in (*bands.T, *(marks ^ identities[:, None]).T)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return df.select(*taken).mapInArrow(run, schema)


def _links_of(ids: list[int], sets: list[frozenset]) -> list[tuple[int, int]]:
    """Links that connect all passages of a block that are similar enough,
    directly or through others: no more links than passages."""
    groups: list[list[int]] = []
    links = []
    for row, own in enumerate(sets):
        joined, apart = [row], []
        for group in groups:
            # One similar member is enough to join a group.
            for other in group:
                few, many = sorted((len(own), len(sets[other])))
                if few >= MIN_SIMILARITY * many and (both := len(own & sets[other])) >= MIN_SIMILARITY * (few + many - both):
                    links.append((ids[other], ids[row]))
                    joined += group
                    break
            else:
                apart.append(group)
        groups = [*apart, joined]
    return links


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            plain = zip(*(batch.column(k).to_pylist() for k in range(4)))
            ends = np.cumsum(pa.compute.list_value_length(batch.column(4)).to_numpy()).tolist()
            shingles = batch.column(4).flatten().to_numpy().tolist()
            for row, first, end in zip(plain, [0, *ends], ends):
                yield *row, frozenset(shingles[first:end])

    links: list[tuple[int, int]] = []
    for _, block in groupby(rows(), key=lambda row: row[:3]):
        _, _, _, ids, sets = zip(*block)
        links += _links_of(ids, sets)
        if len(links) > 100_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["__l", "__r"])
            links = []
    if links:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["__l", "__r"])


def _similar(units: DataFrame, df: DataFrame, id_col: str, text_col: str, scratch: Scratch) -> DataFrame:
    """Links between different passages that share a band and are similar.

    Those within one text are known from its cut. Only bands that hold other
    passages in one text than in another are left to compare.
    """
    bands = F.explode(F.array(*[F.struct(F.col(f"__b{i}").alias("key"), F.col(f"__m{i}").alias("mark")) for i in range(BANDS)])).alias("__band")
    keyed = units.select("__p", "__size", bands).select("__p", "__size", F.col("__band.key").alias("__key"), F.col("__band.mark").alias("__mark"))
    marks = keyed.select("__key", F.col("__p").bitwiseXOR(F.col("__mark")).alias("__mark"))
    met = scratch.keep(
        marks.groupBy("__key").agg(F.min("__mark").alias("__low"), F.max("__mark").alias("__high")).where("__low < __high").select("__key")
    )
    keyed = keyed.drop("__mark")
    members = scratch.keep(maybe_in(keyed, F.col("__key"), met, F.col("__key")).join(met, "__key").distinct())
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / _BLOCK), F.ceil(F.sum("__size") / _BLOCK_SHINGLES))
    sizes = members.groupBy("__key").agg(blocks.cast("int").alias("__blocks"))
    wanted = members.select("__p").distinct()
    # One document per wanted passage is enough to read its shingles from.
    homes = maybe_in(units.select("__p", "__id"), F.col("__p"), wanted, F.col("__p")).join(wanted, "__p").groupBy("__p").agg(F.min("__id").alias("__id"))
    homes = scratch.keep(homes.where("__id is not null").groupBy("__id").agg(F.collect_list("__p").alias("__wanted")))
    texts = maybe_in(df.select(id_col, text_col), F.col(id_col), homes, F.col("__id")).join(homes, F.col(id_col) == F.col("__id"))
    shingles = _cut(texts, id_col, text_col, "__wanted").dropDuplicates(["__p"])
    # A large band is split: each pair of its blocks is compared by itself.
    own = F.pmod(F.xxhash64("__p"), F.col("__blocks")).cast("int")
    spread = members.join(sizes, "__key").withColumn("__own", own).select(
        "__key", "__p", "__own", F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1)).alias("__other")
    )
    placed = spread.select("__key", F.least("__own", "__other").alias("__i"), F.greatest("__own", "__other").alias("__j"), "__p")
    ready = placed.join(shingles, "__p").select("__key", "__i", "__j", "__p", "__shingles")
    dealt = ready.repartition("__key", "__i", "__j").sortWithinPartitions("__key", "__i", "__j", "__p")
    near = units.where(F.size("__near") > 0).select(F.col("__p").alias("__l"), F.explode("__near").alias("__r"))
    return dealt.mapInArrow(_verify, "__l long, __r long").unionByName(near)


def repeated_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, start, words, passage, kept)``: every passage that occurs in
    more than one document or is at least ``MIN_SIMILARITY`` like one in
    another, by its first word and length; ``passage`` names its group, and ``kept`` marks the
    document with the group's smallest id, while the others can have it
    removed.

    Null texts and those of fewer than five words have no passages. Rows that
    share an id count as one document; one without an id can repeat a passage
    of two others, but does not make it repeated.
    """
    scratch = Scratch(df.sparkSession)
    units = scratch.keep(_cut(df, id_col, text_col))
    groups = connected_components(_similar(units, df, id_col, text_col, scratch), "__l", "__r")
    places = units.select("__id", "__start", "__size", "__p")
    often = places.groupBy("__p").agg(F.min("__id").alias("__first"), F.max("__id").alias("__last"))
    grouped = often.join(groups.withColumnRenamed("node", "__p"), "__p", "left").where("__first < __last or component is not null")
    grouped = scratch.keep(grouped.select("__p", F.coalesce("component", "__p").alias("passage"), "__first", "__last"))
    # Neighbouring passages of one document overlap and are alike, so a group must span documents.
    spans = grouped.groupBy("passage").agg(F.min("__first").alias("__first"), F.max("__last").alias("__last")).where("__first < __last")
    named = scratch.keep(grouped.select("__p", "passage").join(spans.select("passage", "__first"), "passage"))
    return maybe_in(places, F.col("__p"), named, F.col("__p")).join(named, "__p").select(
        F.col("__id").alias(id_col),
        F.col("__start").cast("long").alias("start"),
        (F.col("__size") + SHINGLE_WORDS - 1).cast("long").alias("words"),
        "passage",
        F.col("__id").eqNullSafe(F.col("__first")).alias("kept"),
    )


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that repeats across or within documents."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
