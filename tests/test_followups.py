"""Column relations, merged records, salary ranges and follow-ups on small
made-up rows, each against a plain loop or figures worked out by hand."""

import datetime as dt
import math
import random
import re

from tablescrub.jobs import followups, nonprofits, salaries
from tablescrub.operators.nearby import following_nearby, pairs_within
from tablescrub.operators.ranges import count_in_ranges

D0 = dt.date(2020, 1, 1)


def day(k):
    return D0 + dt.timedelta(days=k)


def test_ranges_count_values_at_both_ends(spark):
    rng = random.Random(2)
    values = [(rng.choice("ab"), float(rng.randrange(0, 5000, 250))) for _ in range(300)]
    ranges = [(k, rng.choice("abc"), float(rng.randrange(0, 6000, 125)), float(rng.randrange(0, 6000, 125))) for k in range(80)]
    got = count_in_ranges(spark.createDataFrame(values, "g string, v double"), spark.createDataFrame(ranges, "id int, g string, lo double, hi double"), "g", "v", "lo", "hi", 1000.0)
    for r in got.collect():
        own = [v for g, v in values if g == r.g]
        assert (r.total, r.inside) == ((len(own), sum(r.lo <= v <= r.hi for v in own)) if own else (None, None))
    assert got.count() == len(ranges)


def test_postings_without_salaries_stay(spark):
    posted = spark.createDataFrame([(1, "CLERK", 10.0, 20.0), (2, "CHEF", 10.0, 20.0), (3, "CLERK", 20.0, 10.0)], "posting_id long, title string, salary_range_from float, salary_range_to float")
    paid = spark.createDataFrame([("CLERK", 10.0), ("CLERK", 20.5), ("CLERK", 20.0), (None, 15.0)], "title string, base_salary float")
    rows = {r.posting_id: tuple(r)[4:] for r in salaries.ranges_against_salaries(posted, paid).collect()}
    assert rows == {1: (3, 2, 2 / 3), 2: (0, 0, None), 3: (3, 0, 0.0)}


def test_master_records_take_each_field_from_where_it_is_best(spark):
    rows = [
        ("Acme*", "12-3456789", "9 Elm", None, "NY", "1", "Bronx", 2020),
        ("ACME", "123456789", "9 Elm", "Troy", "NY", "1", "bronx ", 2020),
        ("Beta", "123456789", "1 Oak", "Troy", "NY", "1", "Queens", 2019),
        ("Beta", "12 3456789", None, "Rome", "NY", "1", "Queens", 2021),
        ('"?*', "999999999", None, "Rome", "NY", "1", "Utica", 2021),
        ("x" * 62, "999999999", None, None, None, None, None, 2018),
        ("Lost", "12345", "1 Oak", "Troy", "NY", "1", "Queens", 2019),
        ("Lost", None, "1 Oak", "Troy", "NY", "1", "Queens", 2019),
    ]
    df = spark.createDataFrame(rows, "OrganizationName string, EIN string, Address string, City string, State string, Postcode string, Borough string, FiscalYear int")
    assert {tuple(r) for r in nonprofits.merge_listings(df).collect()} == {
        # Two names and two boroughs tie; the first in binary order is taken.
        ("123456789", "ACME", "BRONX", "9 Elm", "Troy", "NY", "1", 4, 2019, 2021),
        ("999999999", None, "UNSPECIFIED", None, None, None, None, 2, 2018, 2021),
    }


def test_repeats_link_to_the_latest_earlier_day(spark):
    rng = random.Random(3)
    rows = [(k, rng.choice(("1 Elm", " 1 elm ", "2 Oak", " ", None)), "BRONX", rng.choice("xy"), rng.choice((day(rng.randrange(9)), None)), rng.choice((day(rng.randrange(9)), None))) for k in range(90)]
    df = spark.createDataFrame(rows + rows[:20], "RequestId long, IncidentAddress string, Borough string, ComplaintType string, CreatedDate date, ClosedDate date")
    usable = [(k, a.strip().upper(), b, t, c, e) for k, a, b, t, c, e in rows if a and a.strip() and c]
    expected = set()
    for k, a, b, t, c, _ in usable:
        earlier = [(c2, k2, e2) for k2, a2, b2, t2, c2, e2 in usable if (a2, b2, t2) == (a, b, t) and c2 < c]
        c2, k2, e2 = max(earlier, key=lambda r: r[:2]) if earlier else (None, None, None)
        expected.add((k, a, b, t, c, k2, (c - c2).days if earlier else None, bool(e2 and e2 <= c) if earlier else None, len(earlier)))
    got = followups.link_repeats(df).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(usable)


def test_episodes_break_after_a_long_pause(spark):
    visits = [(1, "j", "a", day(0)), (2, "j", "b", day(180)), (4, "j", None, day(361)), (3, "j", "c", day(361)), (5, "j", "d", None), (6, "k", "e", day(5))]
    df = spark.createDataFrame(visits, "INSPECTION_ID long, JOB_ID string, RESULT string, INSPECTION_DATE date")
    assert {tuple(r) for r in followups.visit_episodes(df).collect()} == {
        ("j", 1, day(0), day(180), 2, None, "b"),
        ("j", 2, day(361), day(361), 2, 181, None),
        ("k", 1, day(5), day(5), 1, None, "e"),
    }


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_places_are_found_across_cells_poles_and_the_date_line(spark):
    rng = random.Random(4)
    centres = [(40.7, -74.0), (0.0, 180.0), (89.9995, 10.0), (-90.0, 0.0)]

    def places(n):
        out = [(lat + rng.uniform(-0.008, 0.008), lon + rng.uniform(-0.01, 0.01)) for lat, lon in centres for _ in range(n)]
        return [(max(-90.0, min(90.0, a)), b - 360 if b > 180 else b) for a, b in out]

    left, right = places(40), places(40)
    got = pairs_within(spark.createDataFrame(left, "lat double, lon double"), spark.createDataFrame(right, "lat double, lon double"), 500)
    assert {tuple(r)[:4] for r in got.collect()} == {(*a, *b) for a in left for b in right if metres(a, b) <= 500}


def test_pairs_of_near_places_are_summed_up_where_they_meet(spark):
    rng = random.Random(6)
    spots = [[(round(40.7 + rng.uniform(0, 0.01), 5), round(-74 + rng.uniform(0, 0.01), 5), rng.randrange(9)) for _ in range(80)] for _ in range(2)]
    asked = spark.createDataFrame(spots[0], "lat double, lon double, since long")
    events = spark.createDataFrame([(*s, 2) for s in spots[1]], "lat double, lon double, at long, n long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = following_nearby(asked, events, 500)
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = {tuple(r) for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan.split("SortMergeJoin")[0]
    after = {a: [at for *e, at in spots[1] if at >= a[2] and metres(a[:2], e) <= 500] for a in spots[0]}
    assert got == {(*a, 2 * len(found), min(found)) for a, found in after.items() if found}


def test_inspections_follow_requests(spark):
    rng = random.Random(5)

    def spot():
        return rng.choice(((40.7, -74.0), (40.7001, -74.0), (40.71, -74.0), (math.nan, 0.0), (None, None), (99.0, 0.0)))

    asked = [(k, "x", rng.choice((day(rng.randrange(6)), None)), *spot()) for k in range(60)]
    made = [(k, rng.choice((day(rng.randrange(6)), None)), *spot()) for k in range(60)]
    requests = spark.createDataFrame(asked + asked[:9], "RequestId long, ComplaintType string, CreatedDate date, Latitude double, Longitude double")
    visits = spark.createDataFrame(made, "INSPECTION_ID long, INSPECTION_DATE date, LATITUDE double, LONGITUDE double")
    expected = {}
    for k, _, c, *p in asked:
        if c and p[0] and 40 < p[0] < 41:
            after = [(d, i) for i, d, *q in made if d and d >= c and q[0] and 40 < q[0] < 41 and metres(p, q) <= 500]
            expected[k] = (len(after), min(after)[1] if after else None, (min(after)[0] - c).days if after else None)
    got = followups.inspections_after(requests, visits).collect()
    assert {r.RequestId: tuple(r)[2:5] for r in got} == expected and len(got) == len(expected)
