"""The whole way from documents to packed sequences, over odd rows."""

import random

import pytest

import corpus_pipeline

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "se", "ty") for b in ("ten", "var", "sil", "pex", "gan", "dor", "fim")]


@pytest.fixture
def tables(spark, scratch_dir):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{scratch_dir}/{name}.parquet")

    return scratch_dir, write


def stages(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, folder)
        kept[name] = docs.collect()
    return kept


def test_documents_without_ids_are_judged_by_themselves(spark, tables):
    folder, write = tables
    rng = random.Random(1)

    def prose(count):
        return " ".join(rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(count))

    item, shared, copy = prose(40), prose(12), prose(60)
    own = [prose(30) for _ in range(4)]
    rows = [
        (None, f"{own[0]}\n{shared}"), (None, f"{shared}\n{own[1]}"),
        (None, f"{own[2]} {item}"), (None, copy), (None, copy), (7, own[3]), (7, own[3]), (8, None), (9, ""),
    ]
    write("documents", [(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    write("benchmark", [(1, item)], "item_id long, text string")
    write("labels", [(7, 1, 0)], "doc_id long, quality int, toxic int")
    kept = stages(spark, folder)
    lines = [r.text for r in kept["line dedup"]]
    assert len(lines) == len(rows) and sum((t or "").count(shared) for t in lines) == 1
    assert all(any(o in (t or "") for t in lines) for o in own)
    left = [r.text for r in kept["decontamination"]]
    assert sum(copy in (t or "") for t in left) == 1 and not any(item in (t or "") for t in left)
    assert all(any(o in (t or "") for t in left) for o in (own[0], own[1], own[3]))
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_no_documents_are_no_sequences(spark, tables):
    folder, write = tables
    write("documents", [], "doc_id long, text string, lang string, source string, n_chars long")
    write("benchmark", [], "item_id long, text string")
    write("labels", [], "doc_id long, quality int, toxic int")
    assert corpus_pipeline.run(spark, folder).collect() == []
