"""Which places lie within a distance of each other."""

from __future__ import annotations

from itertools import product
from math import sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0  # metres


def is_place(latitude: Column, longitude: Column) -> Column:
    """Whether both coordinates are known and lie on the globe."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere (haversine formula)."""
    half = [F.pow(F.sin(F.radians(a - b) / 2), 2) for a, b in ((lat1, lat2), (lon1, lon2))]
    part = half[0] + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half[1]
    return 2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(part)))


def _reach(metres: float) -> float:
    """The straight line through the globe that spans ``metres`` on its surface."""
    return 2 * EARTH_RADIUS * sin(min(metres / (2 * EARTH_RADIUS), 1.57))


def _axes() -> list[Column]:
    """The place ``(lat, lon)`` as a point in space, in metres."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return [EARTH_RADIUS * c for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def pairs_within(left: DataFrame, right: DataFrame, metres: float) -> DataFrame:
    """``(left_lat, left_lon, right_lat, right_lon, distance)`` for the different
    places ``(lat, lon)`` of two tables that are at most ``metres`` apart.

    Places are points in space, dealt into cubes twice as wide as the distance.
    What is near enough to a point lies in one of two cubes a side, eight in
    all, also across the date line and at the poles.
    """
    reach = _reach(metres) * (1 + 1e-9) + 1e-3
    probes = left.select("lat", "lon").distinct().select(F.col("lat").alias("left_lat"), F.col("lon").alias("left_lon"), *[a.alias(f"p{k}") for k, a in enumerate(_axes())])
    for k in range(3):
        cubes = F.array_distinct(F.array(*[F.floor((F.col(f"p{k}") + d) / (2 * reach)) for d in (-reach, reach)]))
        probes = probes.withColumn(f"c{k}", F.explode(cubes)).drop(f"p{k}")
    cells = right.select("lat", "lon").distinct().select(
        F.col("lat").alias("right_lat"), F.col("lon").alias("right_lon"), *[F.floor(a / (2 * reach)).alias(f"c{k}") for k, a in enumerate(_axes())]
    )
    apart = distance(*[F.col(c) for c in ("left_lat", "left_lon", "right_lat", "right_lon")])
    near = probes.join(cells, ["c0", "c1", "c2"]).drop("c0", "c1", "c2").withColumn("distance", apart)
    return near.where(F.col("distance") <= metres)


def following_nearby(asked: DataFrame, events: DataFrame, metres: float) -> DataFrame:
    """``(lat, lon, since, n, next)`` for the different ``(lat, lon, since)`` of
    ``asked`` that have ``events`` ``(lat, lon, at, n)`` at most ``metres`` away
    with ``at >= since``: the sum of their ``n`` and their smallest ``at``.

    Cubes are those of :func:`pairs_within`. Each event goes to all cubes that
    it may be near to, so whatever a place needs is in its own cube. Pairs are
    summed up where they meet: what is moved or stored grows with the rows, not
    with the pairs.
    """
    limit = _reach(metres)
    reach = limit * (1 + 1e-9) + 1e-3
    points = asked.select("lat", "lon", "since").distinct().select("lat", "lon", "since", *[a.alias(f"p{k}") for k, a in enumerate(_axes())])
    points = points.withColumn("cube", F.xxhash64(*[F.floor(F.col(f"p{k}") / (2 * reach)) for k in range(3)]))
    spread = events.select("at", F.col("n").alias("__n"), *[a.alias(f"q{k}") for k, a in enumerate(_axes())])
    sides = [[F.floor((F.col(f"q{k}") + d) / (2 * reach)) for d in (-reach, reach)] for k in range(3)]

    def meets_surface(cube: tuple[Column, ...]) -> Column:
        # Squared distances of the cube's nearest and farthest point from the centre of the globe.
        low = [F.least(F.abs(c), F.abs(c + 1)) * F.when((c == -1) | (c == 0), 0).otherwise(1) for c in cube]
        high = [F.greatest(F.abs(c), F.abs(c + 1)) for c in cube]
        near, far = (sum(c * c for c in part) * (4.0 * reach * reach) for part in (low, high))
        return (near <= (EARTH_RADIUS + 1) ** 2) & (far >= (EARTH_RADIUS - 1) ** 2)

    cubes = F.array_distinct(F.array_compact(F.array(*[F.when(meets_surface(c), F.xxhash64(*c)) for c in product(*sides)])))
    spread = spread.withColumn("cube", F.explode(cubes))
    apart = sum((F.col(f"p{k}") - F.col(f"q{k}")) * (F.col(f"p{k}") - F.col(f"q{k}")) for k in range(3))
    met = points.join(spread, "cube").where((F.col("at") >= F.col("since")) & (apart <= limit * limit))
    # The cube is among the keys so that rows are summed up where the join left them.
    return met.groupBy("cube", "lat", "lon", "since").agg(F.sum("__n").alias("n"), F.min("at").alias("next")).drop("cube")
