"""Overdue reports don't depend on how and when messages arrive."""

import datetime as dt
import random

from tablescrub.streaming import overdue
from tablescrub.streaming.service_requests import StreamPaths

START = dt.date(2022, 1, 1)


def _expected(messages):
    clock = max(m[4] for m in messages)
    found = {}
    for key in {m[0] for m in messages}:
        opened = min(m[4] for m in messages if m[0] == key and m[3] == "opened")
        done = min((m[4] for m in messages if m[0] == key and m[3] == "done"), default=None)
        due = opened + dt.timedelta(days=30)
        if clock > due and not (done and done <= due):
            found[key] = (due, done, done is None)
    return found


def _messages():
    rng = random.Random(5)
    rows = []
    for key in range(40):
        opened = START + dt.timedelta(days=rng.randrange(120))
        rows.append((key, "Noise", "BRONX", "opened", opened))
        if key % 3:
            rows.append((key, "Noise", "BRONX", "done", opened + dt.timedelta(days=rng.choice([-2, 3, 30, 31, 60]))))
    return rows + rows[:5]


def _run(spark, folder, files, bytes_per_batch):
    paths = StreamPaths(folder + "/landing", folder + "/sink", folder + "/checkpoint")
    for part in files:
        for rows in part:
            spark.createDataFrame(rows, overdue.MESSAGES).coalesce(1).write.mode("append").parquet(paths.source)
        overdue.run_overdue_reports(spark, paths, bytes_per_batch=bytes_per_batch)
    return paths.sink, {r.RequestId: (r.due_date, r.done_date, r.overdue) for r in overdue.overdue_requests(spark, paths.sink).collect()}


def test_any_order_and_batches_give_the_same_reports(spark, scratch_dir):
    messages = _messages()
    by_date = sorted(messages, key=lambda m: m[4])
    shuffled = random.Random(9).sample(messages, len(messages))
    expected = _expected(messages)
    assert {v[2] for v in expected.values()} == {True, False}
    assert _run(spark, scratch_dir + "/a", [[by_date[:30], by_date[30:50]], [by_date[50:]]], 1)[1] == expected
    assert _run(spark, scratch_dir + "/b", [[shuffled[:20]], [shuffled[20:40], shuffled[40:]]], 1 << 30)[1] == expected


def test_a_report_appears_when_time_runs_out_and_is_withdrawn_later(spark, scratch_dir):
    day = [START + dt.timedelta(days=n) for n in range(41)]
    files = [
        [[(1, "Noise", "BRONX", "opened", day[0])]],
        [[(2, "Noise", "BRONX", "opened", day[31])]],
        [[(1, "Noise", "BRONX", "done", day[40])]],
    ]
    sink, final = _run(spark, scratch_dir, files, 1)
    history = spark.read.parquet(f"{sink}/reports").where("RequestId = 1 and overdue is not null").orderBy("batch").collect()
    assert [r.overdue for r in history] == [True, False]
    assert final == {1: (day[30], day[40], False)}
