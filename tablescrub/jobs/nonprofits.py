"""Nonprofits as organisations rather than as listings."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.functions import category as cat
from tablescrub.functions.text import normalize_name
from tablescrub.jobs import common
from tablescrub.operators.consensus import most_frequent
from tablescrub.operators.linkage import link
from tablescrub.operators.rules import ReferenceListOptions
from tablescrub.plans import clean_sql as csql
from tablescrub.scratch import Scratch

_LOG = logging.getLogger(__name__)

_PLACE = ("Address", "City", "State", "Postcode")
# Words for an organisation's legal form, which listings of it may leave out.
_LEGAL_FORMS = "INC|INCORPORATED|LLC|LTD|LIMITED|CORP|CORPORATION|CO|COMPANY"


def tax_number(ein: Column) -> Column:
    """The nine digits of a tax number, whatever is written between them; null
    for anything else."""
    digits = F.regexp_replace(ein, "[^0-9]", "")
    return F.when(F.length(digits) == 9, digits)


def nonprofit_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per tax number, merged from all its listings: the most
    frequent name and borough, and the latest address as a whole."""
    return merge_listings(common.catalog(spark, data_dir).read("nonprofits"))


def merge_listings(listings: DataFrame) -> DataFrame:
    """See :func:`nonprofit_master_records`. Listings without a usable tax
    number are left out; repeated ones count each time."""
    rows = listings.select(
        tax_number(F.col("EIN")).alias("__ein"), "OrganizationName", "Borough", *_PLACE, F.col("FiscalYear").alias("__year")
    ).where(F.col("__ein").isNotNull())
    name = normalize_name(F.col("OrganizationName"))
    borough = cat.clean_category_value(F.col("Borough"))
    known = [b for b in cat.BOROUGHS.allowed if b != cat.UNSPECIFIED]
    usual = most_frequent(
        rows,
        "__ein",
        {"name": F.when((name != "") & (F.length(name) <= ReferenceListOptions.max_len), name), "borough": F.when(borough.isin(known), borough)},
    )
    # Nulls sort last: each part of the address comes after whether it is missing.
    order = [-F.col("__year"), *[c for p in _PLACE for c in (F.col(p).isNull(), F.col(p))]]
    latest = F.min(F.when(F.col("Address").isNotNull(), F.struct(*[c.alias(f"o{k}") for k, c in enumerate(order)])))
    merged = rows.groupBy("__ein").agg(
        latest.alias("__at"), F.count(F.lit(1)).alias("listings"), F.min("__year").alias("first_year"), F.max("__year").alias("last_year")
    )
    return merged.join(usual, "__ein").select(
        F.col("__ein").alias("ein"),
        "name",
        F.coalesce("borough", F.lit(cat.UNSPECIFIED)).alias("borough"),
        *[F.col(f"__at.o{2 * k + 2}").alias(p.lower()) for k, p in enumerate(_PLACE)],
        "listings",
        "first_year",
        "last_year",
    )


def core_name(name: Column) -> Column:
    """A name without marks, a leading THE and its legal form; null if nothing
    is left."""
    words = F.trim(F.regexp_replace(F.upper(name), r"[^\p{L}\p{N}]+", " "))
    core = F.regexp_replace(F.regexp_replace(words, "^THE ", ""), f"( ({_LEGAL_FORMS}))+$", "")
    return F.when(core != "", core)


def _linkage_fields() -> dict[str, Column]:
    borough = cat.clean_category_value(F.col("Borough"))

    def plain(c: str) -> Column:
        text = F.trim(F.regexp_replace(F.upper(c), r"[^\p{L}\p{N}]+", " "))
        return F.when(~text.isin("", "N A"), text)

    return {
        "name": core_name(F.col("OrganizationName")),
        "address": plain("Address"),
        "postcode": F.nullif(F.regexp_extract("Postcode", r"^\s*(\d{5})", 1), F.lit("")),
        "city": plain("City"),
        "borough": F.when(borough != cat.UNSPECIFIED, borough),
    }


def propose_tax_numbers(listings: DataFrame) -> DataFrame:
    """Each different listing without a usable tax number, with the number
    (``ein``) of the organisation it most likely belongs to and the
    ``probability`` of that. Both are null if no organisation is likelier than
    not."""
    columns = [c for c in listings.columns if c != "EIN"]
    number = tax_number(F.col("EIN"))
    known = listings.where(number.isNotNull()).withColumn("__ein", number)
    unknown = listings.where(number.isNull()).select(*columns).distinct().withColumn("__row", F.monotonically_increasing_id())
    unknown = Scratch(listings.sparkSession).keep(unknown)
    keys = [("name",), ("address", "postcode"), ("name", "postcode"), ("name", "address")]
    found = link(unknown, "__row", known, "__ein", _linkage_fields(), keys)
    return unknown.join(found, "__row", "left").select(*columns, F.col("__ein").alias("ein"), "probability")


def proposal_accuracy(proposals: DataFrame, hidden: DataFrame, known: DataFrame) -> DataFrame:
    """``(proposed, reachable, correct, precision, recall)`` over hidden
    listings. Reachable are those whose own number another listing still
    carries."""
    columns = [c for c in proposals.columns if c not in ("ein", "probability")]
    numbers = known.select(tax_number(F.col("EIN")).alias("__own")).where(F.col("__own").isNotNull()).distinct().withColumn("__held", F.lit(True))
    truth = hidden.select(*columns, tax_number(F.col("EIN")).alias("__own")).where(F.col("__own").isNotNull()).distinct().join(numbers, "__own", "left")
    same = [F.col(f"t.`{c}`").eqNullSafe(F.col(f"p.`{c}`")) for c in columns]
    judged = truth.alias("t").join(proposals.alias("p"), same)
    right = F.count_if(F.col("ein") == F.col("__own"))
    return judged.agg(
        F.count("ein").alias("proposed"),
        F.count_if("__held").alias("reachable"),
        right.alias("correct"),
        F.try_divide(right, F.count("ein")).alias("precision"),
        F.try_divide(right, F.count_if("__held")).alias("recall"),
    )


def nonprofit_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed tax numbers for listings without one. The numbers of the latest
    year are hidden from the learning and show how good the proposals are; the
    log tells precision and recall."""
    listings = common.catalog(spark, data_dir).read("nonprofits")
    latest = listings.agg(F.max("FiscalYear")).first()[0]
    hide = F.coalesce(F.col("FiscalYear") == F.lit(latest), F.lit(False))
    masked = listings.withColumn("EIN", F.when(~hide, F.col("EIN")))
    proposals = Scratch(spark).keep(propose_tax_numbers(masked))
    _LOG.info("tax numbers proposed for hidden listings: %s", proposal_accuracy(proposals, listings.where(hide), masked).first())
    return proposals


# Reference SQL (DuckDB) of what the jobs return.
NONPROFIT_MASTER_RECORDS_SQL = (
    "WITH r AS (SELECT *, regexp_replace(EIN, '[^0-9]', '', 'g') AS e, "
    f"{csql.name_norm_sql('OrganizationName')} AS nm, {csql.borough_value_sql('Borough')} AS b FROM nonprofits), "
    "k AS (SELECT * FROM r WHERE length(e) = 9), "
    "n AS (SELECT e, nm, row_number() OVER (PARTITION BY e ORDER BY count(*) DESC, nm) AS i FROM k "
    "WHERE nm <> '' AND length(nm) <= 61 GROUP BY e, nm), "
    "bo AS (SELECT e, b, row_number() OVER (PARTITION BY e ORDER BY count(*) DESC, b) AS i FROM k "
    "WHERE b IN ('BROOKLYN', 'MANHATTAN', 'BRONX', 'STATEN ISLAND', 'QUEENS') GROUP BY e, b), "
    "a AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY FiscalYear DESC, Address, City NULLS LAST, State NULLS LAST, "
    "Postcode NULLS LAST) AS i FROM k WHERE Address IS NOT NULL), "
    "g AS (SELECT e, count(*) AS listings, min(FiscalYear) AS first_year, max(FiscalYear) AS last_year FROM k GROUP BY e) "
    "SELECT g.e AS ein, n.nm AS name, coalesce(bo.b, 'UNSPECIFIED') AS borough, a.Address AS address, a.City AS city, a.State AS state, "
    "a.Postcode AS postcode, listings, first_year, last_year FROM g LEFT JOIN n ON n.e = g.e AND n.i = 1 "
    "LEFT JOIN bo ON bo.e = g.e AND bo.i = 1 LEFT JOIN a ON a.e = g.e AND a.i = 1"
)
