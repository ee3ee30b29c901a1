"""Which charging sites the operators' registry and the open directory have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import haversine_km
from ..session import cut_lineage
from .cleaning import DEFAULT_OPERATOR, clean_stations, flatten_station_payloads

REACH_M = 100.0
EARTH_M = 6_371_000.0


def _axes() -> list[Column]:
    """A point's place in space, in metres; unlike degrees, they are as long everywhere."""
    lat, lon = F.radians(F.col("latitude").cast("double")), F.radians(F.col("longitude").cast("double"))
    return [F.lit(EARTH_M) * c for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def station_matching(registry: DataFrame, pages: DataFrame, cities: DataFrame) -> DataFrame:
    """Pairs of registry and directory records that are each other's nearest, and all records without a partner.

    Partners lie in the same city at most 100 m apart, and their operators agree or one is
    unknown.  Space is cut into cubes twice as wide as that distance: a directory record meets
    only the registry records whose reach touches its cube, which are at most eight cubes each.
    Records without coordinates of their own stay alone.
    """
    own_places = cities.withColumns({c: F.lit(None).cast("decimal(9,5)") for c in ("latitude", "longitude")})
    directory = clean_stations(flatten_station_payloads(pages, own_places, keep_fetch_order=True))
    unknown = F.lower(F.lit(DEFAULT_OPERATOR))

    def named(stations: DataFrame) -> DataFrame:
        operator = F.nullif(F.nullif(F.lower(F.trim("operator")), unknown), F.lit(""))
        return stations.select("station_id", "city_key", "latitude", "longitude", operator.alias("operator"))

    # either list may be long and is used several times: it is kept once, and joined without copies on every machine
    left, right = cut_lineage(named(registry.dropDuplicates(["station_id"]))), cut_lineage(named(directory))
    width = 2 * REACH_M + 2  # a little more than the reach on both sides, for rounding
    touched = [F.array_distinct(F.array(F.floor((a - width / 2) / width), F.floor((a + width / 2) / width))) for a in _axes()]
    reach = left.where("latitude is not null and longitude is not null").select("*", *[t.alias(f"c{i}") for i, t in enumerate(touched)])
    for i in range(3):
        reach = reach.withColumn(f"c{i}", F.explode(f"c{i}"))
    cube = right.select("*", *[F.floor(a / width).alias(f"c{i}") for i, a in enumerate(_axes())])
    near = reach.alias("r").join(cube.alias("d").hint("merge"), ["city_key", "c0", "c1", "c2"]).select(
        F.col("r.station_id").alias("registry_id"), F.col("d.station_id").alias("directory_id"), "city_key",
        (1000 * haversine_km("r.latitude", "r.longitude", "d.latitude", "d.longitude")).alias("distance_m"),
        (F.coalesce(F.col("r.operator") == F.col("d.operator"), F.lit(True))).alias("agree"))
    near = near.where(F.col("agree") & (F.col("distance_m") <= REACH_M)).drop("agree")

    def nearest(of: str, other: str) -> Column:
        return F.min(F.struct("distance_m", other)).over(Window.partitionBy(of))[other]

    pairs = cut_lineage(near.withColumns({"_d": nearest("registry_id", "directory_id"), "_r": nearest("directory_id", "registry_id")})
                        .where("directory_id = _d and registry_id = _r").drop("_d", "_r"))

    def alone(stations: DataFrame, own: str, other: str) -> DataFrame:
        rest = stations.withColumnRenamed("station_id", own).join(pairs.select(own).hint("merge"), own, "left_anti")
        return rest.select(own, F.lit(None).cast("string").alias(other), "city_key", F.lit(None).cast("double").alias("distance_m"))

    return (pairs.unionByName(alone(left, "registry_id", "directory_id")).unionByName(alone(right, "directory_id", "registry_id"))
            .select("registry_id", "directory_id", "city_key", "distance_m"))
