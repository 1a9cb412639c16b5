"""What follows what: complaints that come back, inspections near complaints,
and pest-control jobs that flare up again.

One address, place or job may hold much of the data. Its rows are first
combined by day, so what has to be put in order is never more than a calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescrub.functions import category as cat
from tablescrub.jobs import common
from tablescrub.operators.nearby import distance, following_nearby, is_place
from tablescrub.plans import clean_sql as csql
from tablescrub.scratch import Scratch


def _cleaned(spark: SparkSession, data_dir: str, dataset_id: str) -> DataFrame:
    """The cleaned dataset; date columns that failed their check are missing."""
    result = common.clean_dataset(spark, data_dir, dataset_id)[1]
    unread = {c: F.lit(None).cast("date") for c in result.skipped_date_columns}
    return result.df.withColumns(unread) if unread else result.df


def repeat_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service request with the latest earlier one of the same type at
    the same address, to find problems that come back."""
    return link_repeats(_cleaned(spark, data_dir, common.SERVICE_REQUESTS))


def link_repeats(requests: DataFrame) -> DataFrame:
    """See :func:`repeat_complaints`. Requests without an address or a date are
    left out, and repeated sends count once. Requests of one day aren't earlier
    than each other; of several on the previous day, the largest id is taken."""
    address = cat.normalize_category(F.col("IncidentAddress"))
    rows = Scratch(requests.sparkSession).keep(
        requests.select("RequestId", address.alias("address"), "Borough", "ComplaintType", "CreatedDate", "ClosedDate")
        .where((F.col("address") != "") & F.col("CreatedDate").isNotNull())
        .distinct()
    )
    place = ["address", "Borough", "ComplaintType"]
    last = F.max(F.struct("RequestId", F.col("CreatedDate").alias("day"), F.col("ClosedDate").alias("closed")))
    days = rows.groupBy(*place, "CreatedDate").agg(last.alias("last"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*place).orderBy("CreatedDate")
    linked = days.select(
        *place, "CreatedDate", F.lag("last").over(before).alias("previous"), F.sum("n").over(before.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier")
    )
    came_back = F.when(F.col("previous").isNotNull(), F.coalesce(F.col("previous.closed") <= F.col("CreatedDate"), F.lit(False)))
    return rows.join(linked, [*place, "CreatedDate"]).select(
        "RequestId",
        *place,
        "CreatedDate",
        F.col("previous.RequestId").alias("previous_id"),
        F.datediff("CreatedDate", "previous.day").alias("days_since"),
        came_back.alias("came_back"),
        F.coalesce("earlier", F.lit(0)).alias("earlier"),
    )


def inspection_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visits of each pest-control job in episodes parted by long pauses,
    to see which jobs flare up again and how they end."""
    return visit_episodes(_cleaned(spark, data_dir, common.INSPECTIONS))


def visit_episodes(inspections: DataFrame, pause_days: int = 180) -> DataFrame:
    """See :func:`inspection_episodes`. A visit more than ``pause_days`` after
    the one before it starts a new episode; visits without a date are left out."""
    date = F.col("INSPECTION_DATE")
    days = inspections.where(date.isNotNull()).groupBy("JOB_ID", date.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("INSPECTION_ID", "RESULT"))["RESULT"].alias("result")
    )
    in_order = Window.partitionBy("JOB_ID").orderBy("day")
    paused = days.withColumn("pause", F.datediff("day", F.lag("day").over(in_order)))
    starts = F.coalesce(F.col("pause") > pause_days, F.lit(True)).cast("int")
    numbered = paused.withColumn("episode", F.sum(starts).over(in_order).cast("int")).withColumn("starts", starts)
    return numbered.groupBy("JOB_ID", "episode").agg(
        F.min("day").alias("first_visit"),
        F.max("day").alias("last_visit"),
        F.sum("n").alias("visits"),
        F.max(F.when(F.col("starts") == 1, F.col("pause"))).alias("pause_days"),
        F.max(F.struct("day", "result"))["result"].alias("last_result"),
    )


def requests_near_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each service request, the pest inspections made nearby on its day or
    later: how many, and the first of them."""
    return inspections_after(_cleaned(spark, data_dir, common.SERVICE_REQUESTS), _cleaned(spark, data_dir, common.INSPECTIONS))


def inspections_after(requests: DataFrame, inspections: DataFrame, metres: float = 500.0) -> DataFrame:
    """See :func:`requests_near_inspections`.

    Requests of one place and day are looked up once, and inspections of one
    place and day are one event. Events are numbered by day and id, so that the
    smallest number is the first inspection.
    """
    scratch = Scratch(requests.sparkSession)
    # Adding zero makes -0.0 and 0.0 one place.
    asked = scratch.keep(
        requests.select("RequestId", "ComplaintType", F.col("CreatedDate").alias("day"), *[(F.col(c) + 0.0).alias(a) for c, a in (("Latitude", "lat"), ("Longitude", "lon"))])
        .where(F.col("day").isNotNull() & is_place(F.col("lat"), F.col("lon")))
        .distinct()
        .withColumn("since", _first_of(F.col("day")))
    )
    visits = (
        inspections.select("INSPECTION_ID", F.col("INSPECTION_DATE").alias("day"), *[(F.col(c) + 0.0).alias(a) for c, a in (("LATITUDE", "lat"), ("LONGITUDE", "lon"))])
        .where(F.col("day").isNotNull() & is_place(F.col("lat"), F.col("lon")))
        .groupBy("lat", "lon", "day")
        .agg(F.count(F.lit(1)).alias("n"), F.min("INSPECTION_ID").alias("id"))
    )
    in_day = F.rank().over(Window.partitionBy("day").orderBy("id"))
    visits = scratch.keep(visits.withColumn("at", _first_of(F.col("day")) + in_day))
    following = following_nearby(asked, visits, metres)
    # Places that share a day and an id share a number; the nearest one counts.
    events = visits.groupBy(F.col("at").alias("next")).agg(F.min("id").alias("id"), F.min("day").alias("next_day"), F.collect_set(F.struct("lat", "lon")).alias("places"))
    nearest = F.array_min(F.transform("places", lambda p: distance(F.col("lat"), F.col("lon"), p["lat"], p["lon"])))
    return asked.join(following, ["lat", "lon", "since"], "left").join(events, "next", "left").select(
        "RequestId",
        "ComplaintType",
        F.coalesce("n", F.lit(0)).alias("inspections"),
        F.col("id").alias("next_inspection_id"),
        F.datediff("next_day", "day").alias("days_until"),
        nearest.alias("distance_m"),
    )


def _first_of(day: Column) -> Column:
    """A number below those of all events of this day and above all earlier ones."""
    return F.unix_date(day).cast("long") * (1 << 40)


# Reference SQL (DuckDB) of what the jobs return.
_REQUESTS = csql.clean_table_sql("service_requests", csql.SERVICE_REQUESTS_COLUMNS, csql.SERVICE_REQUESTS_DATES)
_VISITS = csql.clean_table_sql("inspections", csql.INSPECTIONS_COLUMNS, csql.INSPECTIONS_DATES)
REPEAT_COMPLAINTS_SQL = (
    "WITH r AS (SELECT DISTINCT RequestId, upper(trim(IncidentAddress, ' ')) AS address, Borough, ComplaintType, CreatedDate, ClosedDate "
    f"FROM ({_REQUESTS}) WHERE CreatedDate IS NOT NULL AND trim(IncidentAddress, ' ') <> ''), "
    "e AS (SELECT a.RequestId, b.RequestId AS pid, b.CreatedDate AS d, b.ClosedDate AS c, "
    "row_number() OVER (PARTITION BY a.RequestId ORDER BY b.CreatedDate DESC, b.RequestId DESC) AS i, count(*) OVER (PARTITION BY a.RequestId) AS n "
    "FROM r a JOIN r b ON a.address = b.address AND a.Borough = b.Borough AND a.ComplaintType = b.ComplaintType AND b.CreatedDate < a.CreatedDate) "
    "SELECT r.RequestId, address, Borough, ComplaintType, CreatedDate, pid AS previous_id, CAST(CreatedDate - d AS INTEGER) AS days_since, "
    "CASE WHEN pid IS NOT NULL THEN coalesce(c <= CreatedDate, false) END AS came_back, coalesce(n, 0) AS earlier "
    "FROM r LEFT JOIN e ON e.RequestId = r.RequestId AND i = 1"
)
INSPECTION_EPISODES_SQL = (
    f"WITH v AS (SELECT JOB_ID, INSPECTION_ID, INSPECTION_DATE AS d, RESULT FROM ({_VISITS}) WHERE INSPECTION_DATE IS NOT NULL), "
    "p AS (SELECT *, CAST(d - lag(d) OVER (PARTITION BY JOB_ID ORDER BY d, INSPECTION_ID) AS INTEGER) AS pause FROM v), "
    "e AS (SELECT *, CAST(sum(CASE WHEN pause <= 180 THEN 0 ELSE 1 END) OVER (PARTITION BY JOB_ID ORDER BY d, INSPECTION_ID) AS INTEGER) AS episode FROM p) "
    "SELECT JOB_ID, episode, min(d) AS first_visit, max(d) AS last_visit, count(*) AS visits, arg_min(pause, (d, INSPECTION_ID)) FILTER (pause > 180) "
    "AS pause_days, last(RESULT ORDER BY d, INSPECTION_ID) AS last_result FROM e GROUP BY JOB_ID, episode"
)
REQUESTS_NEAR_INSPECTIONS_SQL = (
    "WITH r AS (SELECT DISTINCT RequestId, ComplaintType, CreatedDate, Latitude AS a, Longitude AS o "
    f"FROM ({_REQUESTS}) WHERE CreatedDate IS NOT NULL AND Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180), "
    "v AS (SELECT INSPECTION_ID, INSPECTION_DATE, LATITUDE AS b, LONGITUDE AS p "
    f"FROM ({_VISITS}) WHERE INSPECTION_DATE IS NOT NULL AND LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180), "
    "m AS (SELECT RequestId, INSPECTION_ID, INSPECTION_DATE, 12742000 * asin(sqrt(pow(sin(radians(a - b) / 2), 2) "
    "+ cos(radians(a)) * cos(radians(b)) * pow(sin(radians(o - p) / 2), 2))) AS m FROM r JOIN v ON INSPECTION_DATE >= CreatedDate AND abs(a - b) < 0.005), "
    "f AS (SELECT *, row_number() OVER (PARTITION BY RequestId ORDER BY INSPECTION_DATE, INSPECTION_ID) AS i, "
    "count(*) OVER (PARTITION BY RequestId) AS n FROM m WHERE m <= 500) "
    "SELECT r.RequestId, ComplaintType, coalesce(n, 0) AS inspections, INSPECTION_ID AS next_inspection_id, "
    "CAST(INSPECTION_DATE - CreatedDate AS INTEGER) AS days_until, m AS distance_m FROM r LEFT JOIN f ON f.RequestId = r.RequestId AND i = 1"
)
