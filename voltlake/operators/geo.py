"""Site selection: distances, demand weights, per-city weighted clustering,
expansion candidates and their stress tests.

Distances and weights are Column expressions and windows.  Clustering is a
numerical loop, so it runs in grouped pandas tasks: permutation replicates and
clustering seeds are grouping columns, which turns thousands of small fits into
one distributed job instead of a serial loop.  A city with very many stations is
cut into strips that are clustered apart, so no task holds more than a bounded
number of places.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..functions import kmeans as km
from ..functions.columns import attach_single_row, haversine_km
from ..session import spread_for_compute
from .joins import salted_join
from .regression import correlation

DEFAULT_SEED = 42
THRESHOLD_KM = 3.0
#: Stations that one task clusters together; a city with more is cut into strips of about as many.
STRIP_STATIONS = 10_000
#: Replicates or seeds for which a task clusters the same places together.
FITS_TOGETHER = 5
#: Centres that look for nearer stations together.
CENTRES_TOGETHER = 20_000


def station_centre_distance(stations_dim: DataFrame, cities: DataFrame) -> DataFrame:
    """Great-circle km from each station to its city centre (NULL for unknown cities)."""
    c = cities.select("city_key", F.col("latitude").alias("_clat"), F.col("longitude").alias("_clon"))
    return stations_dim.join(c, "city_key", "left").select(
        "station_id", "city_key", haversine_km("latitude", "longitude", "_clat", "_clon").alias("distance_km"))


def nearest_station(cities: DataFrame, summary: DataFrame) -> DataFrame:
    """For each city centre, the nearest station of that city (ties to the smallest id)."""
    c = cities.select("city_key", F.col("latitude").alias("_clat"), F.col("longitude").alias("_clon"))
    d = summary.join(c, "city_key").withColumn(
        "_d", haversine_km("latitude", "longitude", "_clat", "_clon"))
    return d.groupBy("city_key").agg(
        F.min_by("station_id", F.struct("_d", "station_id")).alias("nearest_station_id"),
        F.min("_d").alias("nearest_km"))


def demand_weights(summary: DataFrame, per_cluster: int = 4, sessions: str = "total_sessions") -> DataFrame:
    """Integer demand weights per station and the cluster count k per city."""
    s = summary.where(F.col("city_key").isNotNull())
    per_city = s.groupBy("city_key").agg(
        F.min(F.col(sessions) + 1).alias("_m"),
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("latitude", "longitude").alias("_pts"))
    j = s.join(per_city, "city_key")
    return j.select("station_id", "city_key",
                    F.ceil((F.col(sessions) + 1) / F.col("_m")).cast("bigint").alias("weight"),
                    _cluster_count("_n", "_pts", per_cluster).alias("k"))


def _cluster_count(stations: str, places: str, per_cluster: int = 4) -> Column:
    """One cluster for ``per_cluster`` stations, at least two, but no more than there are places."""
    return F.least(F.greatest(F.floor(F.col(stations) / per_cluster), F.lit(2)), F.col(places)).cast("int")


# --------------------------------------------------------------------------- clustering

_CENTRE_FIELDS = ("cluster int, candidate_latitude double, candidate_longitude double, "
                  "nearest_existing_station_km double, cluster_weight double")


def _place(latitude, longitude) -> Column:
    """A number that orders places from south to north, and from west to east on one latitude."""
    return (F.round(latitude * 100_000) * 40_000_000 + F.round((longitude + 180) * 100_000)).cast("bigint")


def _strip(latitude, longitude) -> Column:
    """The strip in which a place lies, by the ``cuts`` of its city (0 in a city without cuts)."""
    return F.size(F.filter(F.coalesce("cuts", F.array().cast("array<bigint>")), lambda c: c < _place(latitude, longitude)))


def strip_cuts(summary: DataFrame, most: int = STRIP_STATIONS) -> DataFrame | None:
    """The places at which cities with over ``most`` stations are cut, in order; None if no city has so many."""
    large = (summary.where(F.col("city_key").isNotNull()).groupBy("city_key")
             .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most))
    largest = large.agg(F.max("_n")).first()[0]
    if largest is None:
        return None
    parts = -(-largest // most)
    place = _place(F.col("latitude").cast("double"), F.col("longitude").cast("double"))
    every = F.greatest(F.floor(F.lit(parts * most) / F.col("_n")), F.lit(1))  # smaller cities need fewer cuts
    return (summary.join(large, "city_key").groupBy("city_key", "_n")
            .agg(F.percentile_approx(place, [i / parts for i in range(1, parts)], 100 * parts).alias("_all"))
            .withColumn("_every", every)
            .select("city_key", F.filter("_all", lambda _, i: (i + 1) % F.col("_every") == 0).alias("cuts")))


def clustering_points(summary: DataFrame, cuts: DataFrame | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Stations with their weight and strip, the clusters of that strip (``k``) and of those before it (``before``)."""
    points = (summary.select("station_id", F.col("latitude").cast("double").alias("latitude"),
                             F.col("longitude").cast("double").alias("longitude"))
              .join(demand_weights(summary), "station_id").withColumn("seed", F.lit(seed)))
    if cuts is None:
        return points.withColumns({"strip": F.lit(0), "before": F.lit(0).cast("bigint")})
    points = (points.drop("k").join(F.broadcast(cuts), "city_key", "left")  # a number for each STRIP_STATIONS stations
              .withColumn("strip", _strip(F.col("latitude"), F.col("longitude"))).drop("cuts"))
    strips = (points.groupBy("city_key", "strip")
              .agg(F.count(F.lit(1)).alias("_n"), F.count_distinct("latitude", "longitude").alias("_pts"))
              .select("city_key", "strip", _cluster_count("_n", "_pts").alias("k")))
    earlier = F.sum("k").over(Window.partitionBy("city_key").orderBy("strip")) - F.col("k")
    return points.join(strips.withColumn("before", earlier), ["city_key", "strip"])


def _cluster_group(keys: list[str], sweep: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([sweep, "latitude", "longitude"])
        fits = pdf.drop_duplicates(sweep)
        pts = pdf[["latitude", "longitude"]].to_numpy(float)[:len(pdf) // len(fits)]
        weights = pdf["weight"].to_numpy(float).reshape(len(fits), -1)
        first = pdf.iloc[0]
        seeds = [km.stable_seed(int(seed), first["city_key"]) + int(first["strip"]) for seed in fits["seed"]]
        parts = []
        for i, (centres, labels, _) in enumerate(km.weighted_kmeans_fits(pts, weights, int(first["k"]), seeds)):
            near, _ = km.nearest_on_earth(centres[:, 0], centres[:, 1], pts[:, 0], pts[:, 1])
            mass = np.bincount(labels, weights=weights[i], minlength=len(centres))
            parts.append(pd.DataFrame({
                **{key: fits[key].iloc[i] for key in keys}, "cluster": np.arange(len(centres)) + int(first["before"]),
                "candidate_latitude": centres[:, 0], "candidate_longitude": centres[:, 1],
                "nearest_existing_station_km": near, "cluster_weight": mass}))
        return pd.concat(parts)
    return run


def _nearer_stations(centres: pd.DataFrame, stations: pd.DataFrame) -> pd.DataFrame:
    """Centres with the distance to the nearest of ``stations``, if that is nearer than the one they know."""
    if len(centres) and len(stations):
        lat, lon = centres["candidate_latitude"].to_numpy(), centres["candidate_longitude"].to_numpy()
        near = [km.nearest_on_earth(lat[i:i + CENTRES_TOGETHER], lon[i:i + CENTRES_TOGETHER],
                                    stations["latitude"], stations["longitude"])[0]
                for i in range(0, len(centres), CENTRES_TOGETHER)]
        centres["nearest_existing_station_km"] = np.minimum(np.concatenate(near), centres["nearest_existing_station_km"])
    return centres


def cluster_centres(points: DataFrame, keys: list[str], cuts: DataFrame | None = None, sweep: str = "seed",
                    stations: DataFrame | None = None) -> DataFrame:
    """Weighted k-means centres per group of ``keys`` (which must include city_key and seed).

    ``points`` are those of ``clustering_points``, repeated for each value of ``sweep``, one of the
    keys; ``stations`` are the points before that.  Stations at one place count as one point with
    their joint weight.  Each centre comes with its great-circle distance to the nearest station
    of its city, in whatever strip.
    """
    group = [*keys, "strip"]
    types = {f.name: f.dataType.simpleString() for f in points.schema.fields}
    schema = ", ".join([*(f"{k} {types[k]}" for k in group), _CENTRE_FIELDS])
    task = ["_fits", "city_key", "strip"]
    several = points.withColumn("_fits", F.floor(F.col(sweep) / FITS_TOGETHER))
    places = spread_for_compute(several, *task, factor=4).groupBy("_fits", *group, "latitude", "longitude").agg(
        F.sum("weight").alias("weight"), F.max("k").alias("k"), F.max("before").alias("before"))
    centres = places.groupBy(*task).applyInPandas(_cluster_group(group, sweep), schema)
    if cuts is None:
        return centres.drop("strip")
    # a nearer station can only lie in strips that the distance to the known one reaches
    reach = F.degrees(F.col("nearest_existing_station_km") / km.EARTH_RADIUS_KM) + 1e-5
    latitude = F.col("candidate_latitude")
    reached = centres.join(F.broadcast(cuts), "city_key", "left").withColumn("strip", F.explode(F.sequence(
        _strip(latitude - reach, F.lit(-180.0)), _strip(latitude + reach, F.lit(180.0))))).select(*centres.columns)
    existing = (points if stations is None else stations).select("city_key", "strip", "latitude", "longitude").distinct()
    found = reached.groupBy("city_key", "strip").cogroup(existing.groupBy("city_key", "strip")).applyInPandas(
        _nearer_stations, schema)
    rest = ["cluster", "candidate_latitude", "candidate_longitude", "cluster_weight"]
    return found.groupBy(*keys, *rest).agg(F.min("nearest_existing_station_km").alias("nearest_existing_station_km"))


def city_centres(summary: DataFrame, seed: int = DEFAULT_SEED, most: int = STRIP_STATIONS) -> DataFrame:
    """The centres of each city's stations, clustered once."""
    cuts = strip_cuts(summary, most)
    return cluster_centres(clustering_points(summary, cuts, seed), ["city_key", "seed"], cuts)


def weighted_kmeans(summary: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Weighted k-means centres of each city's stations (raw degrees, best of ten starts)."""
    return city_centres(summary, seed).select(
        "city_key", "cluster", F.col("candidate_latitude").alias("centre_latitude"),
        F.col("candidate_longitude").alias("centre_longitude"), "cluster_weight")


def expansion_candidates(summary: DataFrame, cities: DataFrame, threshold_km: float = THRESHOLD_KM,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Every cluster centre with its distance to the nearest station, flagged beyond ``threshold_km``."""
    centres = city_centres(summary, seed)
    names = cities.select("city_key", "city_name")
    return centres.join(names, "city_key", "left").select(
        "city_key", "city_name",
        F.round("candidate_latitude", 5).alias("candidate_latitude"),
        F.round("candidate_longitude", 5).alias("candidate_longitude"),
        F.round("nearest_existing_station_km", 2).alias("nearest_existing_station_km"),
        (F.col("nearest_existing_station_km") > threshold_km).alias("expansion_candidate"))


def expansion_map_layer(summary: DataFrame, cities: DataFrame, threshold_km: float = THRESHOLD_KM,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Flagged expansion sites with popup labels, and the point on which a map of all stations is centred."""
    centre = summary.agg(F.avg(F.col("latitude").cast("double")).alias("latitude"),
                         F.avg(F.col("longitude").cast("double")).alias("longitude")).select(
        F.lit("centre").alias("layer"), F.lit(None).cast("string").alias("city_key"), "latitude", "longitude",
        F.lit(None).cast("double").alias("nearest_km"), F.lit(None).cast("string").alias("label"))
    km = F.col("nearest_existing_station_km")
    sites = expansion_candidates(summary, cities, threshold_km, seed).where("expansion_candidate").select(
        F.lit("candidate").alias("layer"), "city_key", F.col("candidate_latitude").alias("latitude"),
        F.col("candidate_longitude").alias("longitude"), km.alias("nearest_km"),
        F.concat(F.lit("Expansion candidate: "), F.coalesce("city_name", F.lit("")), F.lit(" ("),
                 km.cast("decimal(12,2)").cast("string").substr(F.lit(1), F.length(km.cast("decimal(12,2)").cast("string"))
                 - F.when(km.cast("decimal(12,2)").cast("string").endswith("0"), 1).otherwise(0)),
                 F.lit(" km from nearest station)")).alias("label"))
    return centre.unionByName(sites)


def expansion_candidate_count(candidates: DataFrame) -> DataFrame:
    """Flagged candidates per city plus an overall row (scope 'ALL')."""
    per_city = candidates.groupBy("city_key").agg(
        F.count_if("expansion_candidate").cast("bigint").alias("flagged"),
        F.count(F.lit(1)).cast("bigint").alias("centres"))
    total = per_city.agg(F.sum("flagged").cast("bigint").alias("flagged"),
                         F.sum("centres").cast("bigint").alias("centres"))
    return (per_city.select(F.col("city_key").alias("scope"), "flagged", "centres")
            .unionByName(total.select(F.lit("ALL").alias("scope"), "flagged", "centres")))


def threshold_sensitivity(summary: DataFrame, thresholds=(1.0, 2.0, 3.0, 5.0),
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Flagged centres at each distance threshold, clustering once."""
    centres = city_centres(summary, seed)
    t = centres.select("nearest_existing_station_km",
                       F.explode(F.array(*[F.lit(float(x)) for x in thresholds])).alias("threshold_km"))
    return (t.groupBy("threshold_km")
            .agg(F.count_if(F.col("nearest_existing_station_km") > F.col("threshold_km"))
                 .cast("bigint").alias("flagged"))
            .orderBy("threshold_km"))


def seed_stability(summary: DataFrame, seeds=range(20), threshold_km: float = THRESHOLD_KM) -> DataFrame:
    """Flagged centres for each clustering seed, with the range and the distinct counts seen."""
    cuts = strip_cuts(summary)
    base = clustering_points(summary, cuts).drop("seed")
    pts = base.select("*", F.explode(F.array(*[F.lit(int(s)) for s in seeds])).alias("seed"))
    centres = cluster_centres(pts, ["seed", "city_key"], cuts, stations=base)
    per_seed = centres.groupBy("seed").agg(
        F.count_if(F.col("nearest_existing_station_km") > threshold_km).cast("bigint").alias("flagged"))
    stats = per_seed.agg((F.max("flagged") - F.min("flagged")).alias("flagged_range"),
                         F.sort_array(F.collect_set("flagged")).alias("distinct_values"))
    return attach_single_row(per_seed, stats).orderBy("seed")


# --------------------------------------------------------------------------- permutation null

def permute_within_group(df: DataFrame, value: str = "total_sessions", by: str = "city_key",
                         key: str = "station_id", n: int = 200, seed: int = 0, keep=()) -> DataFrame:
    """Shuffle ``value`` among each group's rows once per replicate 1..n.

    Ranks by key and by a seeded hash per replicate pair the rows; the join on
    (replicate, group, rank) moves values without ever collecting a group.
    The columns ``keep`` stay with their rows.
    """
    base = df.where(F.col(by).isNotNull())
    orig = base.withColumn("_r", F.row_number().over(Window.partitionBy(by).orderBy(key)))
    reps = base.select(key, by, *keep, F.explode(F.sequence(F.lit(1), F.lit(n))).alias("replicate"))
    shuffled_rank = F.row_number().over(
        Window.partitionBy("replicate", by).orderBy(F.xxhash64(F.col(key), F.col("replicate"), F.lit(seed)), key))
    reps = reps.withColumn("_r", shuffled_rank)
    vals = orig.select(by, "_r", F.col(value).alias("permuted_" + value))
    return reps.join(vals, [by, "_r"]).select("replicate", by, key, "permuted_" + value, *keep)


def permutation_test(summary: DataFrame, n: int = 200, seed: int = 0, threshold_km: float = THRESHOLD_KM,
                     cluster_seed: int = DEFAULT_SEED) -> DataFrame:
    """Observed flagged count against a within-city permutation null of demand."""
    cuts = strip_cuts(summary)
    points = clustering_points(summary, cuts, cluster_seed)
    observed = (cluster_centres(points, ["city_key", "seed"], cuts)
                .agg(F.count_if(F.col("nearest_existing_station_km") > threshold_km).alias("observed")))
    # a weight depends on a station's sessions and its city's fewest, which no shuffle changes
    keep = [c for c in points.columns if c not in ("station_id", "city_key", "weight")]
    perm = permute_within_group(points, "weight", n=n, seed=seed, keep=keep).withColumnRenamed("permuted_weight", "weight")
    centres = cluster_centres(perm, ["replicate", "city_key", "seed"], cuts, "replicate", points)
    null = (centres.groupBy("replicate")
            .agg(F.count_if(F.col("nearest_existing_station_km") > threshold_km).alias("flagged")))
    stats = null.agg(F.avg("flagged").alias("null_mean"),
                     F.percentile(F.col("flagged").cast("double"), 0.05).alias("null_p05"),
                     F.percentile(F.col("flagged").cast("double"), 0.95).alias("null_p95"),
                     F.count(F.lit(1)).alias("replicates"),
                     F.collect_list("flagged").alias("_null"))
    out = attach_single_row(observed, stats)
    return out.select(
        F.col("observed").cast("bigint").alias("observed_flagged"), "null_mean", "null_p05", "null_p95",
        (F.size(F.filter("_null", lambda x: x >= F.col("observed"))) / F.col("replicates")).alias("p_value"),
        F.col("replicates").cast("int").alias("replicates"))


# --------------------------------------------------------------------------- rank correlation

def average_rank(df: DataFrame, col: str, by: str | None = None, buckets: int = 64) -> DataFrame:
    """Add ``<col>_rank``: the average rank (ties share the mean position).

    Grouped ranks use windows partitioned by ``by``.  Global ranks avoid a
    single-partition window: distinct values are ranked by their counts, in buckets
    of approximate quantiles whose sizes give exact offsets, and joined back.  So
    rows with equal values never have to meet in one task.
    """
    out = f"{col}_rank"
    if by is not None:
        w = Window.partitionBy(by).orderBy(col)
        ties = F.count(F.lit(1)).over(Window.partitionBy(by, col))
        return df.withColumn(out, F.rank().over(w) + (ties - 1) / 2.0)
    values = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    bounds = values.agg(F.percentile_approx(col, [i / buckets for i in range(1, buckets)], 10000).alias("_b"))
    v = attach_single_row(values, bounds).withColumn(
        "_bucket", F.size(F.filter("_b", lambda x: x < F.col(col)))).drop("_b")
    sizes = v.groupBy("_bucket").agg(F.sum("_n").alias("_sz"))
    offsets = sizes.select("_bucket", (F.sum("_sz").over(Window.orderBy("_bucket")) - F.col("_sz")).alias("_off"))
    below = F.sum("_n").over(Window.partitionBy("_bucket").orderBy(col)) - F.col("_n")
    ranks = v.join(F.broadcast(offsets), "_bucket").select(  # one row per bucket
        col, (F.col("_off") + below + (F.col("_n") + 1) / 2.0).alias(out))
    return salted_join(df, ranks, col, "left").select(*df.columns, out)


def spearman_distance_demand(summary: DataFrame, distances: DataFrame) -> DataFrame:
    """Spearman rho and t-based p of distance to centre against total sessions, per city and pooled."""
    rows = (summary.select("station_id", "city_key", F.col("total_sessions").cast("double").alias("s"))
            .join(distances.select("station_id", F.col("distance_km").alias("d")), "station_id")
            .where(F.col("d").isNotNull()))

    def rho(df, scope):
        return df.groupBy(scope).agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            correlation("d_rank", "s_rank").alias("rho"))

    per_city = average_rank(average_rank(rows, "d", "city_key"), "s", "city_key")
    pooled = average_rank(average_rank(rows, "d"), "s").withColumn("_scope", F.lit("ALL"))
    out = (rho(per_city.withColumn("_scope", F.col("city_key")), "_scope")
           .unionByName(rho(pooled, "_scope")).withColumnRenamed("_scope", "scope"))
    valid = (F.col("n") >= 3) & F.col("rho").isNotNull() & ~F.isnan("rho")
    r = F.when(valid, F.col("rho"))
    return out.select("scope", "n", r.alias("rho"), rank_correlation_p(r, F.col("n")).alias("p_value"))


@F.pandas_udf(DoubleType())
def rank_correlation_p(rho: pd.Series, n: pd.Series) -> pd.Series:
    """Two-sided p of a correlation from Student's t with n - 2 degrees of freedom (0 when |rho| = 1)."""
    from ..functions.distributions import t_two_sided_p

    def one(r, m):
        if r is None or pd.isna(r) or m < 3:
            return None
        if abs(r) >= 1.0:
            return 0.0
        t = r * np.sqrt((m - 2) / (1.0 - r * r))
        return t_two_sided_p(float(t), float(m - 2))
    return pd.Series([one(r, m) for r, m in zip(rho, n)], dtype="float64")


def map_layers(summary: DataFrame) -> DataFrame:
    """Station markers: radius 3 + min(sessions / 40, 6) and a popup label."""
    return summary.select(
        "station_id", F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        (F.lit(3.0) + F.least(F.col("total_sessions") / 40.0, F.lit(6.0))).alias("radius"),
        F.concat(F.col("station_id"), F.lit(" ("), F.coalesce("city_name", F.lit("")), F.lit(") - "),
                 F.col("total_sessions").cast("string"), F.lit(" sessions")).alias("label"))
