"""Repeated and nearly repeated lines across documents.

Equal lines meet by their hashes. For lines that differ by a few edits, a line
is split into one segment more than the edits allowed, so at least one segment
survives unchanged, and only little shifted, in any line that close (Li et
al., "Pass-Join", 2011). Segments are indexed by their number and the line's
length; longer or equal lines probe the index with the few substrings that can
match. What collides is verified by a banded edit distance that moves a whole
band of the alignment at once, as bits of a number.

Everything is DataFrame functions. Whole lines are shuffled only for the few
that collide; up to then a line is a handful of hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.functions.let import let
from tablescrub.operators.components import connected_components
from tablescrub.operators.prefilter import maybe_in
from tablescrub.scratch import Scratch

MAX_EDITS = 2
MIN_NEAR_CHARS = 20  # shorter lines count as repeated only if they are equal


def segment_keys(line: Column, chars: Column, max_edits: int) -> tuple[list[Column], list[Column]]:
    """Hashes to index a line by, and hashes to look for lines of its length
    or up to ``max_edits`` shorter."""

    def key(segment: int, length: Column, shift: int) -> Column:
        width = F.floor(length / (max_edits + 1)).cast("int")
        size = width if segment <= max_edits else length - width * max_edits
        return F.xxhash64(F.lit(segment), length, F.substring(line, width * (segment - 1) + 1 + shift, size))

    index = [key(i, chars, 0) for i in range(1, max_edits + 2)]
    probes = []
    for shorter in range(max_edits + 1):
        for i in range(1, max_edits + 2):
            after = max_edits + 1 - i
            for shift in range(max(1 - i, shorter - after), min(i - 1, shorter + after) + 1):
                if shorter or shift:
                    probes.append(key(i, chars - shorter, shift))
    return index, index + probes


# Frequent letters in languages of Latin script; lines without any are not told apart by them.
LETTERS = "eatnirsohdlu"


def letter_counts(line: Column) -> Column:
    """How often a line has each of ``LETTERS``, modulo 16, in one number."""
    counts = [F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit(""))) for letter in LETTERS]
    packed = [F.shiftleft(F.pmod(n, F.lit(16)).cast("long"), 4 * k) for k, n in enumerate(counts)]
    return sum(packed[1:], packed[0])


def counts_differ_by(left: Column, right: Column) -> Column:
    """At least how much two lines' letter counts differ in total. An edit
    changes the total by two at most."""

    def apart(k: int) -> Column:
        gap = F.pmod(F.shiftright(left, 4 * k) - F.shiftright(right, 4 * k), F.lit(16))
        return F.least(gap, 16 - gap)

    return sum((apart(k) for k in range(1, len(LETTERS))), apart(0))


def letter_pairs(line: Column) -> Column:
    """Which of 64 bits stand for an odd number of a line's pairs of
    neighbouring characters. An edit changes four pairs, so four bits, at most."""

    def bits(chars: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(chars) - 1, F.lit(1)))
        bit = F.transform(places, lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(F.get(chars, i - 1), F.get(chars, i)).bitwiseAND(F.lit(63))))
        return F.aggregate(bit, F.lit(0).cast("long"), lambda all_bits, one: all_bits.bitwiseXOR(one))

    return let(F.regexp_extract_all(line, F.lit("(?s)."), F.lit(0)), bits)


def edits_within(left: Column, right: Column, most: int) -> Column:
    """Edit distance of two strings, or null if it is above ``most``.

    ``reach[d]`` holds, as bits, the diagonals of the alignment that ``d``
    edits can reach; each character of ``right`` moves all of them at once.
    Only ``2 * most + 1`` diagonals matter.
    """
    band, full = 2 * most + 1, (1 << (2 * most + 1)) - 1

    def without_common_start(pair: Column) -> Column:
        """Both strings without the equal chunks they start with, reversed."""
        size = F.greatest(F.lit(16), F.floor(F.length(pair["a"]) / 32).cast("int"))

        def cut(size: Column) -> Column:
            chunks = F.sequence(F.lit(0), F.floor(F.length(pair["a"]) / size).cast("int"))
            differ = F.filter(chunks, lambda i: F.substring(pair["a"], i * size + 1, size) != F.substring(pair["b"], i * size + 1, size))
            skip = F.coalesce(F.get(differ, F.lit(0)) * size, F.length(pair["a"]))
            return F.struct(*[F.reverse(F.substring(pair[x], skip + 1, F.lit(1 << 30))).alias(x) for x in "ab"])

        return let(size, cut)

    def chars(s: Column) -> Column:
        return F.regexp_extract_all(s, F.lit("(?s)."), F.lit(0))

    def distance(a: Column, b: Column) -> Column:
        def same(j: Column) -> Column:
            bits = [F.when(F.get(a, j + (o - most)) == F.get(b, j), 1 << o).otherwise(0) for o in range(band)]
            return sum(bits[1:], bits[0])

        def advance(reach: Column, match: Column) -> Column:
            rows = [reach["d0"].bitwiseAND(match)]
            for d in range(1, most + 1):
                old = reach[f"d{d - 1}"]
                step = reach[f"d{d}"].bitwiseAND(match).bitwiseOR(old).bitwiseOR(F.shiftright(old, 1))
                rows.append(step.bitwiseOR(F.shiftleft(rows[-1], 1)).bitwiseAND(F.lit(full)))
            return F.struct(*[r.alias(f"d{d}") for d, r in enumerate(rows)])

        start = F.struct(*[F.lit(((2 << d) - 1) << most & full).alias(f"d{d}") for d in range(most + 1)])
        steps = F.when(F.size(b) > 0, F.transform(F.sequence(F.lit(0), F.size(b) - 1), same)).otherwise(F.array().cast("array<int>"))
        end = F.call_function("shiftleft", F.lit(1), F.size(a) - F.size(b) + most)

        def answer(reach: Column) -> Column:
            return F.coalesce(*[F.when(reach[f"d{d}"].bitwiseAND(end) != 0, d) for d in range(most + 1)])

        return F.aggregate(steps, start, advance, answer)

    # What both start or end with costs no edits, and is most of a line worth comparing.
    core = let(let(F.struct(left.alias("a"), right.alias("b")), without_common_start), without_common_start)
    found = let(core, lambda pair: let(chars(pair["a"]), lambda a: let(chars(pair["b"]), lambda b: distance(a, b))))
    return F.when(F.abs(F.length(left) - F.length(right)) <= most, found)


def _lines(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    lines = df.select(F.col(id_col).alias("__id"), F.posexplode(F.split(text_col, "\n")).alias("__at", "__line"))
    return lines.where(F.trim("__line") != "").withColumn("__h", F.xxhash64("__line"))


def _near_links(lines: DataFrame, max_edits: int, min_chars: int, scratch: Scratch) -> DataFrame:
    """Pairs of different lines, by hash, within ``max_edits`` of each other."""
    long_lines = lines.where(F.length("__line") >= min_chars)
    index, probes = segment_keys(F.col("__line"), F.length("__line"), max_edits)
    names = [f"__k{i}" for i in range(len(probes))]
    # Grouping by plain numbers keeps one row of keys per different line, combined before the shuffle.
    counts = letter_counts(F.col("__line")).alias("__n")
    keyed = scratch.keep(long_lines.select("__h", counts, *[k.alias(n) for k, n in zip(probes, names)]).distinct())
    shorter = keyed.select(F.col("__h").alias("__a"), F.col("__n").alias("__an"), F.explode(F.array(*names[: len(index)])).alias("__ak"))
    longer = keyed.select(F.col("__h").alias("__b"), F.col("__n").alias("__bn"), F.explode(F.array(*names)).alias("__bk"))
    close = (F.col("__a") != F.col("__b")) & (counts_differ_by(F.col("__an"), F.col("__bn")) <= 2 * max_edits)
    meets = (F.col("__ak") == F.col("__bk")) & close
    # Lines made from one template share segments in all pairs, few of which are near. So lines that meet any other
    # are found first, each once, and their pairs of letters tell which pairs to form.
    left = scratch.keep(shorter.join(longer, meets, "left_semi").distinct())
    right = scratch.keep(longer.join(shorter, meets, "left_semi").distinct())
    wanted = left.select(F.col("__a").alias("__h")).unionByName(right.select(F.col("__b").alias("__h"))).distinct()
    met = maybe_in(long_lines.select("__h", "__line"), F.col("__h"), wanted, F.col("__h")).join(wanted, "__h").distinct()
    texts = scratch.keep(met.withColumn("__p", letter_pairs(F.col("__line"))))
    left = left.join(texts.select(F.col("__h").alias("__a"), F.col("__p").alias("__ap")), "__a")
    right = right.join(texts.select(F.col("__h").alias("__b"), F.col("__p").alias("__bp")), "__b")
    alike = F.bit_count(F.col("__ap").bitwiseXOR(F.col("__bp"))) <= 4 * max_edits
    pairs = scratch.keep(left.join(right, meets & alike).select("__a", "__b").distinct())
    lefts = texts.select(F.col("__h").alias("__a"), F.col("__line").alias("__left"))
    rights = texts.select(F.col("__h").alias("__b"), F.col("__line").alias("__right"))
    near = edits_within(F.col("__left"), F.col("__right"), max_edits).isNotNull()
    return pairs.join(lefts, "__a").join(rights, "__b").where(near).select("__a", "__b")


def repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = MAX_EDITS, min_near_chars: int = MIN_NEAR_CHARS) -> DataFrame:
    """``(id_col, line, first_id, first_line, kept)``: every line that occurs
    more than once, exactly or within ``max_edits`` edits, with the first place
    of its group. ``line`` counts from 0; ``kept`` marks that first place.

    Lines within reach of each other through further lines form one group, and
    the place with the smallest id, then line, is its first. Blank lines never
    count as repeated. Null and empty texts have no lines. Rows that share an
    id count as one document, as do those without one.
    """
    scratch = Scratch(df.sparkSession)
    lines = _lines(df, id_col, text_col)
    groups = connected_components(_near_links(lines, max_edits, min_near_chars, scratch), "__a", "__b")
    # Two hashes, so that different lines fall together by chance only one time in 2 ** 128.
    places = lines.select("__id", "__at", "__h", F.xxhash64(F.lit(1), "__line").alias("__h2"))
    counts = places.groupBy("__h", "__h2").agg(F.count(F.lit(1)).alias("__n"))
    grouped = counts.join(groups.withColumnRenamed("node", "__h"), "__h", "left").where((F.col("__n") > 1) | F.col("component").isNotNull())
    named = grouped.select(
        "__h", "__h2", F.coalesce("component", "__h").alias("__c"), F.when(F.col("component").isNull(), F.col("__h2")).otherwise(0).alias("__c2")
    )
    members = scratch.keep(places.join(named, ["__h", "__h2"]).select("__id", "__at", "__c", "__c2"))
    place = F.struct(F.col("__id").alias("id"), F.col("__at").alias("at"))
    firsts = members.groupBy("__c", "__c2").agg(F.min(place).alias("__first"))
    return members.join(firsts, ["__c", "__c2"]).select(
        F.col("__id").alias(id_col),
        F.col("__at").alias("line"),
        F.col("__first.id").alias("first_id"),
        F.col("__first.at").alias("first_line"),
        (place == F.col("__first")).alias("kept"),
    )


def drop_repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with every repeated line removed but for its first place.

    No row is dropped: a document made of repeats only keeps its row with an
    empty text.
    """
    gone = repeated_lines(df, id_col, text_col).where(~F.col("kept"))
    per_document = gone.groupBy(F.col(id_col).alias("__id")).agg(F.collect_set("line").alias("__gone"))

    def left(parts: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("__gone"))
        return F.array_join(F.transform(stay, lambda i: F.get(parts, i)), "\n")

    cut = F.when(F.col("__gone").isNull() | F.col(text_col).isNull(), F.col(text_col)).otherwise(let(F.split(text_col, "\n"), left))
    joined = df.join(per_document, df[id_col].eqNullSafe(per_document["__id"]), "left")
    return joined.withColumn(text_col, cut).select(*df.columns)


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that repeats across or within documents."""
    return repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
