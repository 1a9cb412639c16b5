"""Tax numbers proposed for listings without one. All organisations here are
made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from tablescrub.jobs.nonprofits import core_name, nonprofit_record_linkage, proposal_accuracy, propose_tax_numbers

SCHEMA = (
    "OrganizationName string, EIN string, Address string, City string, State string, Postcode string, "
    "Borough string, CorporateStatus string, ContractAgency string, FiscalYear int"
)


def _row(name, ein, address="1 Main Street", postcode="10001", year=2020):
    return (name, ein, address, "Bronx", "NY", postcode, "BRONX", "Active", None, year)


def _listings():
    rng = random.Random(3)
    rows = []
    for n in range(60):
        for year in (2019, 2020, 2021):
            name = rng.choice(["Group {} Inc", "THE GROUP {}", '"Group {}, Inc."'])
            rows.append(_row(name.format(n), None if year == 2021 else f"{100000000 + n}", f"{rng.randrange(900)} Oak Lane", str(10001 + rng.randrange(90)), year))
    return rows


@pytest.fixture(scope="module")
def proposed(spark):
    twins = [_row("Garden Club", "200000001", "5 Elm Road", "10400"), _row("Garden Club", "200000002", "9 Fir Road", "10500")]
    open_ = [_row("Garden Club LLC", None, "9 fir road", "10500"), _row("Garden Club", "12", "77 Far Away", "10900"), _row(None, None, None, None), _row("Unheard Of", None, "3 New Way", "10999")]
    crowd = [_row("Parents Association", str(300000000 + n), f"{n} School Street", "10700") for n in range(40)]
    lost = [_row("Parents Association", None, "7 School Street", "10700"), _row("Parents Association", None, "99 Hill", "10800")]
    rows = _listings() + twins + open_ * 2 + crowd + lost
    return propose_tax_numbers(spark.createDataFrame(rows, SCHEMA)).collect()


def test_most_listings_find_their_organisation(proposed):
    found = [(r.ein, f"{100000000 + int(''.join(filter(str.isdigit, r.OrganizationName)))}") for r in proposed if r.FiscalYear == 2021]
    assert len(found) == 60 and all(a == b for a, b in found)


def test_shared_names_need_more_evidence(proposed):
    by_address = {(r.OrganizationName, r.Address): r.ein for r in proposed if r.FiscalYear == 2020}
    assert by_address == {
        ("Garden Club LLC", "9 fir road"): "200000002",
        ("Garden Club", "77 Far Away"): None,
        (None, None): None,
        ("Unheard Of", "3 New Way"): None,
        ("Parents Association", "7 School Street"): "300000007",
        ("Parents Association", "99 Hill"): None,
    }


def test_core_names(spark):
    names = ["The Elm Fund, Inc.", '"ELM  fund"\n', "Elm Fund Co. LLC", "%#", "Inc"]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select(core_name(F.col("n"))).collect()
    assert [r[0] for r in rows] == ["ELM FUND"] * 3 + [None, "INC"]


def test_no_listings(spark):
    assert propose_tax_numbers(spark.createDataFrame([], SCHEMA)).count() == 0


def test_hidden_numbers_are_found_again(spark, data_root):
    listings = spark.read.parquet(f"{data_root}/sf0.1/nonprofits.parquet")
    latest = F.col("FiscalYear") == listings.agg(F.max("FiscalYear")).first()[0]
    result = nonprofit_record_linkage(spark, f"{data_root}/sf0.1")
    score = proposal_accuracy(result, listings.where(latest), listings.where(~latest)).first()
    assert score.reachable >= 100 and score.precision >= 0.9 and score.recall >= 0.8
