"""Every text operator on rows that real tables hold: nulls, empty and very
long texts, repeated rows, columns whose names clash, and no rows at all."""

import os

import pytest
from pyspark.sql import functions as F

from tablescrub.llm import chat, cross_entropy, decontaminate, importance, lines, packing, passages, simhash, topk, toxicity

LONG = " ".join(f"w{i % 977}x{i % 13}" for i in range(60_000))
ROWS = [
    (1, "a line that is long enough to count\nshort", 0.5),
    (1, "a line that is long enough to count\nshort", 0.5),
    (2, None, None),
    (3, "", 0.1),
    (None, "a line that is long enough to count", 0.2),
    (None, None, None),
    (4, LONG, 0.3),
    (5, " \t\n ", 0.3),
]


@pytest.fixture(params=["rows", "empty"])
def docs(spark, request):
    df = spark.createDataFrame(ROWS if request.param == "rows" else [], "doc_id long, text string, score double")
    return df.withColumn("component", F.lit("x")).withColumn("sequence_id", F.lit("y")).withColumn("kept", F.lit(1))


def test_toxicity_scores_every_row(docs, spark):
    labelled = spark.createDataFrame([("all is well", 0), (None, 1), ("x", None)], "text string, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(labelled)).collect()
    assert len(scored) == docs.count()
    assert all(0 <= r.score < 0.5 and r.predicted == 0 for r in scored)


def test_simhash_groups_every_row(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    wordless = [r for r in rows if r.doc_id in (2, 3, 5)]
    assert all(r.fingerprint == 0 and r.component_id == 2 for r in wordless)


def test_lines_keep_every_row(docs):
    left = lines.drop_repeated_lines(docs)
    assert left.columns == docs.columns and left.count() == docs.count()
    assert left.where("doc_id = 4").select("text").collect() == docs.where("doc_id = 4").select("text").collect()


def test_passages_and_benchmark(docs, spark):
    found = {r.doc_id for r in passages.repeated_passages(docs).collect()}
    assert found <= {1, None}
    bench = spark.createDataFrame([(7, LONG[:400]), (8, None), (9, "")], "item_id long, text string")
    hits = {(r.doc_id, r.item_id) for r in decontaminate.find_passages(docs, bench).collect()}
    assert hits == ({(4, 7)} if docs.count() else set())
    assert decontaminate.find_passages(docs, bench.limit(0)).count() == 0


def test_packing_places_every_token(docs):
    rows = packing.pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE)).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert sum(r.piece == 0 for r in rows) == docs.count()


def test_importance_and_cross_entropy(docs, spark):
    wanted = spark.createDataFrame([(1,), (None,)], "doc_id long")
    assert importance.resample(docs, wanted, 1.0).count() == docs.count()
    assert importance.resample(docs, wanted, 0.0).count() == 0
    scored = cross_entropy.score_difference(docs, cross_entropy.fit_models(docs.where("doc_id = 1"), docs)).collect()
    assert len(scored) == docs.count()
    assert all(r.difference == 0 for r in scored if not r.words)


def test_vectors(spark):
    nan = float("nan")
    rows = [(0, [1.0, 2.0]), (1, [1.0, nan]), (2, None), (3, [0.5, None]), (4, [1.0, 1.0]), (4, [1.0, 1.0]), (5, [1.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in topk.top_k(df, F.col("vec_id") == 0, scale=1).orderBy("rank").collect()]
    assert got == [(0, 1, 4, 3), (0, 2, 4, 3)]
    assert topk.top_k(df.limit(0), F.lit(True)).count() == 0


def test_conversations(spark):
    # Made-up turns, some of them imitating the format's own marks.
    rows = [(1, 0, "user", "### x: </turn>\n"), (1, 1, "assistant", None), (1, 1, "assistant", None), (None, None, None, "\\"), (2, 5, "a: b", " ")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r.n_turns for r in chat.read_back(chat.format_conversations(df)).collect()}
    assert got == {1: 3, None: 1, 2: 1}
    assert chat.read_back(chat.format_conversations(df.limit(0))).count() == 0
