"""What city contracts are worth, and which of them cleaning loses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescrub.jobs import common
from tablescrub.plans import clean_sql as csql
from tablescrub.plans.clean import evaluate, plan_rules

QUARTILES = {"p25": 1, "p50": 2, "p75": 3}


def money(text: Column) -> Column:
    """An amount written with ``$``, thousands commas or spaces; null if what is
    left isn't a plain decimal number."""
    plain = F.translate(text, "$, ", "")
    return F.when(plain.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), plain.cast("double"))


def vendor_amount_by_procurement_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts and their cleaned amounts per agency and procurement method,
    with how many the rule for hourly rates drops.

    Amounts are counted per value before they are put in order, so quartiles
    need no group in memory.
    """
    ds = common.load_dataset(spark, data_dir, common.VENDOR_CONTRACTS)
    ev = evaluate(ds.raw, plan_rules(ds.raw, ds.spec), keep_raw=True)
    groups = ["agency", "procurement_method"]
    kept = ev.keep_all()
    amount = F.when(kept, money(ev.raws.get("contract_amount", F.col("contract_amount"))))
    rows = ev.frame.select(*groups, kept.alias("kept"), (~ev.keeps["hourly_rate"]).alias("dropped"), amount.alias("amount"))
    counts = rows.groupBy(*groups, "amount").agg(F.count(F.lit(1)).alias("n"), F.count_if("kept").alias("kept"), F.count_if("dropped").alias("dropped"))
    known = F.when(F.col("amount").isNotNull(), F.col("n"))
    upto = F.sum(known).over(Window.partitionBy(*groups).orderBy("amount"))
    placed = counts.select("*", upto.alias("upto"), F.sum(known).over(Window.partitionBy(*groups)).alias("amounts"))
    return placed.groupBy(*groups).agg(
        F.sum("n").alias("contracts"),
        F.sum("dropped").alias("rate_dropped"),
        F.sum("kept").alias("kept"),
        F.sum(F.col("amount") * F.col("n")).alias("total_amount"),
        *[F.min(F.when(4 * F.col("upto") >= q * F.col("amounts"), F.col("amount"))).alias(name) for name, q in QUARTILES.items()],
    )


# Reference SQL (DuckDB) of what the job returns.
_KEPT = csql.raw_kept_sql("vendor_contracts", csql.VENDOR_CONTRACTS_COLUMNS, csql.VENDOR_CONTRACTS_DATES)
_PLAIN = "replace(replace(replace(k.contract_amount, '$', ''), ',', ''), ' ', '')"
VENDOR_AMOUNT_BY_PROCUREMENT_METHOD_SQL = (
    f"WITH a AS (SELECT v.*, k.contract_id IS NOT NULL AS ok, CASE WHEN regexp_full_match({_PLAIN}, '-?[0-9]+(\\.[0-9]+)?') "
    f"THEN CAST({_PLAIN} AS DOUBLE) END AS x FROM vendor_contracts v LEFT JOIN ({_KEPT}) k USING (contract_id)) "
    "SELECT agency, procurement_method, count(*) AS contracts, "
    f"count(*) FILTER (NOT coalesce({csql.number_sql('hourly_rate')} >= 0, false)) AS rate_dropped, count(*) FILTER (ok) AS kept, "
    "sum(x) AS total_amount, quantile_disc(x, 0.25) AS p25, quantile_disc(x, 0.5) AS p50, quantile_disc(x, 0.75) AS p75 FROM a GROUP BY 1, 2"
)
