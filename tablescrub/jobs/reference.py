"""Nonprofit name reference list, and matching vendor names against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.functions import text
from tablescrub.jobs import common
from tablescrub.plans import clean_sql as csql
from tablescrub.operators.reference import connected_components, within_edit_distance
from tablescrub.operators.rules import ReferenceListOptions, build_reference_list
from tablescrub.session import output_dir
from tablescrub.sources.csv import read_csv, write_csv

# Longest normalised name accepted in the reference list; longer entries are sentences.
MAX_NAME_LENGTH = 61


def reference_list(spark: SparkSession, data_dir: str, distinct: bool = False) -> DataFrame:
    """Normalised nonprofit names, nulls and sentences dropped."""
    nonprofits = common.catalog(spark, data_dir).read("nonprofits")
    return build_reference_list(
        nonprofits, "OrganizationName", ReferenceListOptions(max_len=MAX_NAME_LENGTH, distinct=distinct)
    )


def _export(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = output_dir(spark, name)
    write_csv(df, path, mode="overwrite", single_file=True)
    return read_csv(spark, path, schema="Name string")


def nonprofit_reference_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reference list with repeats, exported as one CSV file with one
    header line (a rerun replaces it) and read back from that file."""
    return _export(spark, reference_list(spark, data_dir), "reference/nonprofit_names")


def nonprofit_reference_list_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reference list without repeats, exported as one CSV file."""
    return _export(spark, reference_list(spark, data_dir, distinct=True), "reference/nonprofit_names_distinct")


def _vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    contracts = common.catalog(spark, data_dir).read("vendor_contracts")
    return contracts.select("contract_id", text.normalize_name(F.col("vendor_name")).alias("vendor_name_norm"))


def vendor_reference_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contract's normalised vendor name and whether it is exactly a
    reference name. The reference side is de-duplicated first, so repeated
    names never repeat a contract."""
    names = reference_list(spark, data_dir, distinct=True).select(
        F.col("Name").alias("vendor_name_norm"), F.lit(True).alias("__hit")
    )
    vendors = _vendors(spark, data_dir)
    joined = vendors.join(names, "vendor_name_norm", "left")
    matched = F.coalesce(F.col("__hit"), F.lit(False)) & (F.col("vendor_name_norm") != "")
    return joined.select("contract_id", "vendor_name_norm", F.coalesce(matched, F.lit(False)).alias("matched"))


def vendor_fuzzy_match(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """For contracts whose vendor name is not in the reference list, every
    reference name within edit distance 1 or 2, for manual review."""
    names = reference_list(spark, data_dir, distinct=True)
    vendors = _vendors(spark, data_dir).where(F.col("vendor_name_norm") != "")
    unmatched = vendors.join(names.withColumnRenamed("Name", "vendor_name_norm"), "vendor_name_norm", "left_anti")
    # Names longer than the longest reference name plus the distance cannot match.
    candidates = unmatched.where(F.length("vendor_name_norm") <= MAX_NAME_LENGTH + max_distance)
    pairs = within_edit_distance(candidates, "vendor_name_norm", names, "Name", max_distance)
    return unmatched.join(pairs, "vendor_name_norm").select("contract_id", "vendor_name_norm", "Name", "distance")


def _named_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    nonprofits = common.catalog(spark, data_dir).read("nonprofits").where(F.col("OrganizationName").isNotNull())
    return nonprofits.withColumn("name_norm", text.normalize_name(F.col("OrganizationName")))


def nonprofit_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised names reached from at least two distinct raw spellings,
    with the number of spellings and rows."""
    rows = _named_rows(spark, data_dir)
    grouped = rows.groupBy("name_norm").agg(
        F.count_distinct("OrganizationName").alias("spellings"), F.count(F.lit(1)).alias("rows")
    )
    return grouped.where(F.col("spellings") >= 2)


def nonprofit_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised names grouped into entities: names linked directly or
    through others by a shared nine-digit tax number form one entity, named
    by its smallest name."""
    rows = _named_rows(spark, data_dir).where(F.col("name_norm") != "")
    digits = F.regexp_replace(F.col("EIN"), r"[^0-9]", "")
    ein = F.when(F.length(digits) == 9, digits)
    nodes = rows.select("name_norm").distinct()
    edges = rows.select("name_norm", ein.alias("ein")).where(F.col("ein").isNotNull())
    labels = connected_components(edges, "name_norm", "ein")
    return nodes.join(labels, "name_norm", "left").select(
        "name_norm", F.coalesce(F.col("component"), F.col("name_norm")).alias("entity")
    )


# Reference SQL (DuckDB) of what the reference-list jobs return.
_NORM = csql.name_norm_sql("OrganizationName")
_LIST = f"SELECT {_NORM} AS Name FROM nonprofits WHERE OrganizationName IS NOT NULL AND length({_NORM}) <= 61"
NONPROFIT_REFERENCE_LIST_SQL = _LIST
NONPROFIT_REFERENCE_LIST_DISTINCT_SQL = f"SELECT DISTINCT Name FROM ({_LIST})"
VENDOR_REFERENCE_MATCH_SQL = (
    f"SELECT contract_id, n AS vendor_name_norm, coalesce(n <> '' AND n IN (SELECT Name FROM ({_LIST})), false) AS matched "
    f"FROM (SELECT contract_id, {csql.name_norm_sql('vendor_name')} AS n FROM vendor_contracts)"
)
VENDOR_FUZZY_MATCH_SQL = (
    f"WITH ref AS (SELECT DISTINCT Name FROM ({_LIST})), "
    f"v AS (SELECT contract_id, {csql.name_norm_sql('vendor_name')} AS vendor_name_norm FROM vendor_contracts), "
    "u AS (SELECT * FROM v WHERE vendor_name_norm <> '' AND vendor_name_norm NOT IN (SELECT Name FROM ref)) "
    "SELECT contract_id, vendor_name_norm, Name, CAST(levenshtein(vendor_name_norm, Name) AS INTEGER) AS distance "
    "FROM u, ref WHERE levenshtein(vendor_name_norm, Name) BETWEEN 1 AND 2"
)
NONPROFIT_NAME_VARIANTS_SQL = (
    f"SELECT {_NORM} AS name_norm, CAST(count(DISTINCT OrganizationName) AS BIGINT) AS spellings, "
    "CAST(count(*) AS BIGINT) AS rows FROM nonprofits WHERE OrganizationName IS NOT NULL GROUP BY 1 "
    "HAVING count(DISTINCT OrganizationName) >= 2"
)
