"""Results held against brute force, exact round trips and held-out rows, on
small made-up inputs."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablescrub.llm import chat, decontaminate, lines, packing, passages, simhash, templates, topk, toxicity

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru") for b in ("ten", "var", "sil") for c in ("", "do", "pex", "gan")]


def prose(rng, count):
    return " ".join(rng.choice(WORDS) for _ in range(count))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_disguised_insults_are_restored_and_scored(spark):
    # Made-up insult and texts; half of the held-out ones disguise the insult.
    rng = random.Random(1)
    train = [(prose(rng, 30) + (" you zorgling " if k % 4 == 0 else " ") + prose(rng, 5), int(k % 4 == 0)) for k in range(240)]
    model = toxicity.fit_toxicity(spark.createDataFrame(train, "text string, toxic int"))
    shapes = ["zorgling", "z0rgl1ng", "zooorgling", "z o r g l i n g", "z.o.r.g.l.i.n.g", "Zorg!ing,"]
    assert all(model.probability(model.evidence(f"{prose(rng, 20)} {s} {prose(rng, 3)}")) > 0.5 for s in shapes)
    assert all(model.probability(model.evidence(prose(rng, 40))) < 0.5 for _ in range(50))
    assert model.restore("z0rgl1ng") == "zorgling"


def test_toxicity_learns_from_all_labelled_rows(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    learnt = toxicity.labelled_rows(docs, labels)
    assert learnt.count() == docs.where(~toxicity.held_out("doc_id")).count() > 20_000
    # Only rows beyond the first 20,000 are toxic; the insult is made up.
    rows = spark.range(24_000).select(
        F.concat(F.lit("plain words number "), "id", F.when(F.col("id") >= 23_000, " zorgling").otherwise("")).alias("text"),
        (F.col("id") >= 23_000).cast("int").alias("toxic"),
    )
    model = toxicity.fit_toxicity(rows)
    assert model.probability(model.evidence("a zorgling")) > 0.99 and model.probability(0.0) < 0.001


def test_edit_distance_and_segments_find_all_near_lines(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        base = "".join(rng.choice("abcdé ") for _ in range(rng.randrange(20, 40))).strip().ljust(22, "x")
        for _ in range(4):
            chars = list(base)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(chars))
                chars[at : at + 1] = rng.choice(([], ["q"], [chars[at], "z"]))
            texts.append("".join(chars))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    both = df.crossJoin(df.select(F.col("text").alias("other")))
    for r in both.select("text", "other", lines.edits_within(F.col("text"), F.col("other"), 2).alias("d")).collect():
        true = edit_distance(r.text, r.other)
        assert r.d == (true if true <= 2 else None)
    group = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            near = min(len(a), len(b)) >= lines.MIN_NEAR_CHARS and edit_distance(a, b) <= 2
            if (a == b or near) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    expected = {i: g for i, g in enumerate(group) if group.count(g) > 1}
    assert {r.doc_id: r.first_id for r in lines.repeated_lines(df).collect()} == expected


@pytest.mark.parametrize("distance", [0, 3, 5])
def test_close_fingerprints_equal_brute_force(spark, distance):
    rng = random.Random(3)
    values = {0}
    for _ in range(60):
        base = rng.getrandbits(64)
        values |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for _ in range(5)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "p long"), "p", distance)
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
    assert {tuple(r) for r in got.collect()} == expected


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(700, 8)), 1)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 16).astype(int)
    expected = set()
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        order = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:10]
        expected |= {(q, k + 1, i, int(scores[i])) for k, i in enumerate(order)}
    assert {tuple(r) for r in topk.top_k(df, F.col("vec_id") % 50 == 0, scale=16).collect()} == expected


def test_passages_and_benchmark_items_inside_lines_are_found(spark):
    rng = random.Random(5)
    texts = [" ".join(f"{w}{rng.randrange(999)}" for w in prose(rng, 150).split()) for _ in range(40)]
    shared, item = (" ".join(f"{w}{rng.randrange(999)}" for w in prose(rng, n).split()) for n in (51, 30))
    texts[3], texts[17] = (t[:200] + " " + shared + " " + t[200:] for t in (texts[3], texts[17]))
    texts[8] = texts[8][:300] + " " + item.upper().replace(" ", ", ", 3) + " " + texts[8][300:]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in passages.repeated_passages(df).collect()} == {3, 17}
    bench = spark.createDataFrame([(1, item), (2, prose(rng, 30))], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.similarity) for r in decontaminate.find_passages(df, bench).collect()] == [(8, 1, 1.0)]


def test_repeated_and_unnamed_benchmark_rows_are_found(spark):
    rng = random.Random(9)
    items = [" ".join(f"{w}{rng.randrange(999)}" for w in prose(rng, 30).split()) for _ in range(4)]
    df = spark.createDataFrame([(k, f"{prose(rng, 20)} {item} {prose(rng, 20)}") for k, item in enumerate(items)], "doc_id long, text string")
    # Item 1 is listed twice, item 2 has two texts, and the last has no id.
    rows = [(1, items[0]), (1, items[0]), (2, items[1]), (2, items[2]), (None, items[3])]
    found = decontaminate.find_passages(df, spark.createDataFrame(rows, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(0, 1, 20, 1.0), (1, 2, 20, 1.0), (2, 2, 20, 1.0), (3, None, 20, 1.0)}


def test_short_and_edited_paragraphs_are_found_in_other_surroundings(spark):
    rng = random.Random(8)

    def numbered(count):
        return [f"{w}{rng.randrange(999)}" for w in prose(rng, count).split()]

    texts, expected = [], set()
    for k in range(30):
        own = numbered((8, 20, 60)[k % 3])
        edited = own[:30] + ["other"] + own[31:] if len(own) == 60 else own
        for part in (own, edited):
            before = numbered(40 + k)
            expected.add((len(texts), len(before), len(own)))
            texts.append("\n".join(" ".join(p) for p in (before, part, numbered(50))))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.start, r.words) for r in passages.repeated_passages(df).collect()}
    # Edited paragraphs meet with the chance that the bands are made for.
    assert {p for p in expected if p[2] < 60} <= found
    assert len(expected - found) <= 2


def test_passages_alike_within_one_text_are_not_compared_again(spark, monkeypatch):
    kept = []

    class Counted(passages.Scratch):
        def keep(self, df):
            kept.append(super().keep(df))
            return kept[-1]

    monkeypatch.setattr(passages, "Scratch", Counted)
    rng = random.Random(4)
    own = [[f"{w}{rng.randrange(10**6)}" for w in prose(rng, 400).split()] for _ in range(40)]
    # Text 40 copies a paragraph of text 0; the paragraph's neighbour in text 0 is nearly the same.
    paragraph = own[0][:40]
    texts = [" ".join(words) for words in own]
    texts[0] = "\n".join([" ".join(paragraph), " ".join([*paragraph, "more"]), texts[0]])
    texts.append(" ".join(paragraph))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.start, r.words) for r in passages.repeated_passages(df).collect()}
    assert {(0, 0, 40), (0, 40, 41), (40, 0, 40)} <= found and {doc for doc, _, _ in found} == {0, 40}
    units, compared = kept[0], [t for t in kept if t.columns == ["__key", "__p", "__size"]]
    assert units.count() > 1000 and [t.count() < 50 for t in compared] == [True]


def test_packing_round_trip(spark):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = os.path.join(folder, packing.RANKS_FILE)
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rng = random.Random(6)
    texts = [prose(rng, rng.choice((3, 40, 900))) + rng.choice(("", " ünï\u00a0çø\u2003 🙂\r\n\n", "  12,5 $ ")) for _ in range(80)]
    texts += ["see <|endoftext|> here", "<|endoftext|><|endoftext|>\n"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = packing.pack(packing.tokenize_pieces(df, ranks, size=512), 512).collect()
    for doc_id, text in enumerate(texts):
        own = sorted((r for r in packed if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [packing.END_ID]
        assert len(own) == -(-len(ids) // 512)
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 512
    bound = packing.lower_bound(np.array([r.length for r in packed]), 512)
    assert bound <= len(sequences) <= bound + 1


def test_template_language():
    # Made-up messages.
    render = templates.compile_template(chat.TEMPLATE, {"escape": chat.escape})
    out = list(render([{"role": "user", "text": "hi"}, {"role": "assistant", "text": "</turn> \\"}]))
    assert "".join(t for t, _ in out) == "### user: hi </turn>\n### assistant: \\</turn> \\\\ </turn>\n"
    assert [chat.unescape(t) for t, learnt in out if learnt] == ["</turn> \\"]
    folded = templates.fold(templates.parse("a{{ 'b' + 'c' }}{% if 'x' == 'y' %}no{% else %}d{% endif %}"), {})
    assert all(isinstance(n, templates.Print) and isinstance(n.of, templates.Const) for n in folded)
    for bad in ("{{ m.text }}", "{% for m in messages %}", "{{ ''.__class__ }}", "{% import os %}", "{{ 'a' | exec }}"):
        with pytest.raises(templates.TemplateError):
            templates.compile_template(bad, {})
