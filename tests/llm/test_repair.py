"""Repaired conversations held against a search over all edits. All messages
are made up, and many are broken on purpose."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from tablescrub.llm.repair import cheapest_edits, repair_conversations, summarise_repairs


def search(kinds):
    """Cost and edits of the cheapest repair, by trying every edit at every place."""
    lawful = re.compile("(s?(ua)+)?")
    starts = {"", "s", "su", "sua", "u", "ua"}

    @lru_cache(None)
    def rest(at, written, inserted):
        best = []
        if at == len(kinds) and lawful.fullmatch(written):
            best.append((0, ""))

        def go(edit, cost, add, step):
            now = written + add
            now = now[:-2] if re.fullmatch("s?(ua)(ua|u).?", now) and now[:-2] in starts else now
            if now in starts:
                more = rest(at + step, now, 0 if step else inserted + 1)
                if more:
                    best.append((cost + more[0], edit + more[1]))

        if inserted < 3:
            go("I", 2, "u", 0), go("I", 2, "a", 0)
        if at < len(kinds):
            role, fault = kinds[at]
            go("D", 3, "", 1)
            if fault in "t-":
                extra = fault == "t"
                go("K", extra, role, 1) if role in ("s", "u", "a") else None
                go("R", 2 + extra, "u", 1), go("R", 2 + extra, "a", 1)
        return min(best) if best else None

    return rest(0, "", 0)


def test_runs_are_repaired_as_cheaply_as_a_full_search(spark):
    rng = random.Random(1)
    for _ in range(400):
        runs = [(rng.choice("suax"), rng.choice("--tb"), rng.choice((1, 1, 2, 5))) for _ in range(rng.randrange(5))]
        kinds = tuple((role, fault) for role, fault, n in runs for _ in range(n))
        assert cheapest_edits(runs) == search(kinds)[1]


def test_a_very_long_run_is_unrolled(spark):
    edits = cheapest_edits([("u", "-", 100_001)])
    assert len(edits.replace("I", "")) == 100_001
    # Every second question can become an answer; the last one needs an answer inserted.
    assert edits.count("R") == 50_000 and edits.count("I") == 1


@pytest.fixture
def conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi?"), (2, 0, "user", "Hi?"), (2, 3, "assistant", "cut off"), (2, 4, "user", " \t"),
        (3, None, None, None), (3, None, "user", ""),
        (None, 5, "user", "No id."), (None, 9, "user", "Long. " * 200_000 + "!"),
    ]  # made up
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, edit string, h0 int")


def test_faults_edits_and_digests(conversations):
    edited = repair_conversations(conversations)
    found = {r.conv_id: r for r in summarise_repairs(edited).collect()}
    assert [found[1][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [0, 0, 0, 0, 0, 0, "KKK"]
    assert [found[2][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [2, 1, 1, 1, 1, 7, "KDKD"]
    assert [found[3][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [0, 2, 0, 0, 1, 6, "DD"]
    assert (found[None].gaps, found[None].audit, found[None].cost) == (3, "KR", 2)
    for conv_id, text in ((1, "system:Be kind.\nuser:Hi?\nassistant:Hello."), (2, "user:Hi?\nassistant:cut off"), (3, "")):
        assert found[conv_id].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert edited.where("edit != 'D' and conv_id = 2").select("role", "text").collect() == [("user", "Hi?"), ("assistant", "cut off")]


def test_no_rows_have_nothing_to_repair(conversations):
    assert summarise_repairs(repair_conversations(conversations.limit(0))).collect() == []
