"""Cleaning operators: payload flattening, source fallback, dedup, parsing,
imputation, interpolation and the data-quality counts.

All steps are declarative DataFrame expressions.  The only shuffles are the
ones the semantics require: dedup by key, and per-city windows over the
(fixed-size) weather calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import attach_single_row, normalize_label, parse_mixed_timestamp, round_binary
from ..session import spread_for_sort
from ..sources.schemas import POI_ENTRIES, WEATHER_RESPONSE
from .joins import salted_join

DIRECTORY_SOURCE = "openchargemap_api"
WEATHER_API_SOURCE = "open_meteo_api"
STATION_COLUMNS = ["station_id", "station_name", "city_key", "operator", "latitude", "longitude",
                   "num_connectors", "connector_type", "power_kw", "data_source"]
DEFAULT_POWER_KW = 22
DEFAULT_CONNECTOR = "Type 2"
DEFAULT_OPERATOR = "Unknown Operator"


# --------------------------------------------------------------------------- payloads

def is_whole_json(body: str) -> Column:
    """Whether a text is one valid JSON value with nothing after it.

    Spark's parser ignores what follows a value, so the text is read as the first field of
    an object: the second field is only found if the first one ends where the text does.
    """
    wrapped = F.concat(F.lit('{"body":'), F.col(body), F.lit(',"end":1}'))
    return F.from_json(wrapped, "end int")["end"].isNotNull()


def flatten_station_payloads(pages: DataFrame, cities: DataFrame, keep_fetch_order: bool = False) -> DataFrame:
    """One station row per point of interest of every directory page.

    Missing fields take documented defaults: power is the largest connection's
    (22 kW when 0 or absent), connector type the first connection's (``Type 2``),
    at least one connector, the city's centre when coordinates are missing,
    ``Unknown Operator`` and ``<city_key>-station``.  A body that is not a JSON
    array yields no rows.  With ``keep_fetch_order`` the page's ``fetched_at``
    and ``page`` are kept for latest-fetch dedup.
    """
    entries = (pages.where(F.json_array_length("body").isNotNull() & is_whole_json("body"))
               .select("city_key", "page", "fetched_at",
                       F.explode(F.from_json("body", POI_ENTRIES)).alias("e"))
               .where(F.col("e.ID").isNotNull()))
    centres = cities.select(F.col("city_key").alias("_ck"),
                                        F.col("latitude").alias("_clat"),
                                        F.col("longitude").alias("_clon"))
    conns = F.coalesce(F.col("e.Connections"), F.array())
    max_power = F.array_max(F.transform(conns, lambda c: F.coalesce(c["PowerKW"], F.lit(0.0))))
    power = F.when(F.coalesce(max_power, F.lit(0.0)) > 0, max_power).otherwise(F.lit(float(DEFAULT_POWER_KW)))
    first_type = F.get(conns, 0)["ConnectionType"]["Title"]
    cols = [
        F.concat(F.lit("OCM-"), F.col("e.ID").cast("string")).alias("station_id"),
        F.coalesce(F.col("e.AddressInfo.Title"), F.concat(F.col("city_key"), F.lit("-station"))).alias("station_name"),
        F.col("city_key"),
        F.coalesce(F.col("e.OperatorInfo.Title"), F.lit(DEFAULT_OPERATOR)).alias("operator"),
        F.coalesce(round_binary(F.col("e.AddressInfo.Latitude"), 5).cast("decimal(9,5)"), F.col("_clat"))
        .alias("latitude"),
        F.coalesce(round_binary(F.col("e.AddressInfo.Longitude"), 5).cast("decimal(9,5)"), F.col("_clon"))
        .alias("longitude"),
        F.greatest(F.size(conns), F.lit(1)).cast("int").alias("num_connectors"),
        F.coalesce(first_type, F.lit(DEFAULT_CONNECTOR)).alias("connector_type"),
        power.cast("int").alias("power_kw"),
        F.lit(DIRECTORY_SOURCE).alias("data_source"),
    ]
    if keep_fetch_order:
        cols += [F.col("fetched_at"), F.col("page")]
    return entries.join(centres, entries["city_key"] == centres["_ck"], "left").select(*cols)


def unnest_weather_payloads(feeds: DataFrame) -> DataFrame:
    """Zip each response's parallel daily arrays into city-day rows.

    Position i of ``daily.time`` gives one row; a shorter or missing array
    gives NULL at that position.  Values are rounded half away from zero to one
    decimal.  Invalid JSON or a missing ``daily.time`` gives no rows.
    """
    parsed = feeds.where(is_whole_json("body")).select("city_key", F.from_json("body", WEATHER_RESPONSE)["daily"].alias("d"))
    rows = parsed.select("city_key", "d", F.posexplode(F.col("d.time")).alias("i", "t"))
    temp = F.try_element_at(F.col("d.temperature_2m_mean"), F.col("i") + 1)
    rain = F.try_element_at(F.col("d.precipitation_sum"), F.col("i") + 1)
    return rows.select(
        "city_key",
        F.try_to_date(F.col("t")).alias("date"),
        F.round(temp, 1).cast("decimal(5,1)").alias("temp_avg_c"),
        F.round(rain, 1).cast("decimal(6,1)").alias("precipitation_mm"),
        F.lit(WEATHER_API_SOURCE).alias("source"),
    )


def prefer_source(primary: DataFrame, fallback: DataFrame, key: str = "city_key") -> DataFrame:
    """Per ``key``: all primary rows when it has any, else all fallback rows.

    The set of keys with primary rows is small (one per city), so the anti
    join is a broadcast once adaptive execution has measured it.
    """
    primary_keys = primary.select(key).where(F.col(key).isNotNull()).distinct()
    kept_fallback = fallback.join(primary_keys, on=key, how="left_anti")
    return primary.unionByName(kept_fallback, allowMissingColumns=True)


def source_fallback_union(pages: DataFrame, registry: DataFrame, cities: DataFrame,
                          keep_fetch_order: bool = False) -> DataFrame:
    """Directory stations for cities that have any, registry rows elsewhere."""
    primary = flatten_station_payloads(pages, cities, keep_fetch_order)
    fallback = registry.withColumnRenamed("source", "data_source")
    out = prefer_source(primary, fallback)
    return out if keep_fetch_order else out.select(*STATION_COLUMNS)


# --------------------------------------------------------------------------- dedup

def dedup_keep_first(df: DataFrame, keys, order_by) -> DataFrame:
    """Keep the first row per key by ``order_by`` (ascending).

    One hash shuffle on the key; Spark plans the ``row_number() == 1`` filter
    as a window group limit so each key keeps a single candidate early.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order_by] if isinstance(order_by, (str, Column)) else list(order_by)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def first_copies(sessions: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """The first-exported row of every raw session id; an export of any length is sorted in tasks of about the same size.

    Ids have long beginnings in common, so rows are sorted by a hash of the id first, which
    settles nearly every comparison.  ``counted`` is a stored table with as many rows, if ``sessions`` isn't one.
    """
    dealt = spread_for_sort(sessions, "session_id", counted=counted)
    hashed = dealt.withColumn("_hash", F.xxhash64("session_id"))
    return dedup_keep_first(hashed, ["_hash", "session_id"], "export_seq").drop("_hash")


# --------------------------------------------------------------------------- stations

def clean_stations(union: DataFrame) -> DataFrame:
    """Dedup the station union per station_id and normalise labels.

    Directory duplicates keep the latest fetch, then the highest page; registry
    copies are identical so any one is kept.
    """
    deduped = dedup_keep_first(union, "station_id",
                               [F.col("fetched_at").desc_nulls_last(), F.col("page").desc_nulls_last()])
    return deduped.select(
        "station_id", "station_name", "city_key",
        F.trim("operator").alias("operator"),
        "latitude", "longitude", "num_connectors",
        normalize_label("connector_type").alias("connector_type"),
        "power_kw", "data_source")


def station_union(pages: DataFrame, registry: DataFrame, cities: DataFrame) -> DataFrame:
    """The station union before dedup, with fetch order columns."""
    return source_fallback_union(pages, registry, cities, keep_fetch_order=True)


# --------------------------------------------------------------------------- weather

def interpolate_by_position(df: DataFrame, value: str, by: str, order_by: str) -> DataFrame:
    """Fill NULL ``value`` linearly by position among the distinct ``order_by`` values per ``by``.

    Edges take the nearest known value; a group with no known value stays NULL.
    NULL copies of one position share the value, and known values stay.  Both directions are running
    frames (ascending and descending), so the cost is linear per group.
    """
    points = (df.groupBy(by, order_by).agg(F.max(F.col(value).cast("double")).alias("_v")))
    w_pos = Window.partitionBy(by).orderBy(order_by)
    points = points.withColumn("_pos", F.row_number().over(w_pos))
    known_pos = F.when(F.col("_v").isNotNull(), F.col("_pos"))
    w_up = w_pos.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_down = Window.partitionBy(by).orderBy(F.col(order_by).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    points = (points
              .withColumn("_pv", F.last("_v", ignorenulls=True).over(w_up))
              .withColumn("_pp", F.last(known_pos, ignorenulls=True).over(w_up))
              .withColumn("_nv", F.last("_v", ignorenulls=True).over(w_down))
              .withColumn("_np", F.last(known_pos, ignorenulls=True).over(w_down)))
    filled = (F.when(F.col("_v").isNotNull(), F.col("_v"))
              .when(F.col("_pv").isNull(), F.col("_nv"))
              .when(F.col("_nv").isNull(), F.col("_pv"))
              .otherwise(F.col("_pv") + (F.col("_nv") - F.col("_pv"))
                         * (F.col("_pos") - F.col("_pp")) / (F.col("_np") - F.col("_pp"))))
    points = points.select(by, order_by, filled.alias("_filled"))
    return (df.join(points, [by, order_by], "left")
            .withColumn(value, F.coalesce(F.col(value).cast("double"), "_filled")).drop("_filled"))


def fill_forward_backward(df: DataFrame, value: str, by: str, order_by: str) -> DataFrame:
    """Fill NULL ``value`` with the latest earlier known value per ``by``, or else the earliest later one."""
    order = Window.partitionBy(by).orderBy(order_by)
    before = F.last(value, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(value, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    return df.withColumn(value, F.coalesce(before, after))


def clean_traffic(traffic: DataFrame) -> DataFrame:
    """One congestion value for each city and each day that any city has; gaps filled forward, then backward."""
    known = traffic.groupBy("city_key", "date").agg(F.max("congestion_index").alias("congestion_index"))
    days = traffic.agg(F.collect_set("date").alias("days"))  # the calendar, whatever the number of rows
    grid = attach_single_row(traffic.select("city_key").distinct(), days).select("city_key", F.explode("days").alias("date"))
    rows = grid.join(known, ["city_key", "date"], "left").withColumn("is_filled", F.col("congestion_index").isNull())
    return fill_forward_backward(rows, "congestion_index", "city_key", "date").select(
        "city_key", "date", "congestion_index", "is_filled")


def weather_union(feeds: DataFrame, daily: DataFrame) -> DataFrame:
    """Service responses where a city has one, fallback rows elsewhere."""
    api = unnest_weather_payloads(feeds)
    return prefer_source(api, daily.select("city_key", "date", "temp_avg_c", "precipitation_mm", "source"))


def weather_fill_report(union: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows before cleaning, NULL temperatures before and after interpolation, and how many were filled."""
    before = union.agg(F.count(F.lit(1)).alias("weather_rows"),
                       F.count_if(F.col("temp_avg_c").isNull()).alias("temperatures_missing"))
    after = clean.agg(F.count_if(F.col("temp_avg_c").isNull()).alias("temperatures_still_missing"))
    wide = attach_single_row(before, after).withColumn(
        "temperatures_filled", F.col("temperatures_missing") - F.col("temperatures_still_missing"))
    return _long(wide, ["weather_rows", "temperatures_missing", "temperatures_filled", "temperatures_still_missing"])


def clean_weather(feeds: DataFrame, daily: DataFrame) -> DataFrame:
    """Clean daily weather with temperatures interpolated per city."""
    union = weather_union(feeds, daily)
    out = interpolate_by_position(union, "temp_avg_c", "city_key", "date")
    return out.select("city_key", "date", F.col("temp_avg_c").cast("double").alias("temp_avg_c"),
                      "precipitation_mm", "source")


# --------------------------------------------------------------------------- sessions

def impute_energy(sessions: DataFrame, stations: DataFrame, efficiency: float = 0.85,
                  cap_kwh: float = 95.0, hot_from: DataFrame | None = None) -> DataFrame:
    """Fill NULL energy from duration and the station's rated power.

    estimate = duration_min / 60 * power_kw * efficiency, capped at ``cap_kwh``,
    rounded half to even to 2 decimals in exact decimal arithmetic.  Unknown
    stations or NULL inputs leave energy NULL.  Only rows that need a value
    join the station list, so the other ~97% of sessions never shuffle for it;
    that join spreads busy stations over several tasks (``hot_from`` is where
    station frequencies are counted).  Adds boolean ``imputed``.
    """
    eff = F.lit(efficiency).cast("decimal(6,4)")
    need = sessions.where(F.col("energy_kwh").isNull())
    have = sessions.where(F.col("energy_kwh").isNotNull()).withColumn("imputed", F.lit(False))
    power = stations.select("station_id", F.col("power_kw").alias("_power"))
    est = F.col("duration_min") * F.col("_power").cast("decimal(10,0)") * eff / F.lit(60).cast("decimal(2,0)")
    capped = F.when(est > F.lit(cap_kwh), F.lit(cap_kwh)).otherwise(est)
    filled = F.bround(capped, 2).try_cast("decimal(8,2)")
    joined = salted_join(need, power, "station_id", "left", salt_by=["session_id"], hot_from=hot_from)
    imputed = (joined.withColumn("energy_kwh", filled)
               .withColumn("imputed", F.col("energy_kwh").isNotNull())
               .drop("_power"))
    return have.unionByName(imputed.select(*have.columns))


def _with_start_ts(raw: DataFrame) -> DataFrame:
    return raw.withColumn("start_ts", parse_mixed_timestamp("start_time")).drop("start_time")


def session_steps(raw: DataFrame) -> DataFrame:
    """The first copy of each session by export order, with ``start_ts`` (NULL when unparseable) for its start text.

    A broken first copy still loses the session.  The text is parsed before the dedup,
    as a timestamp takes less room in the shuffle.
    """
    return first_copies(_with_start_ts(raw), counted=raw)


def imputed_first_copies(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """The first copy of each session with its energy imputed.

    An estimate depends on its own row alone, so it can be made before the dedup.  After it, the
    rows with and without energy would each sort all sessions.
    """
    return first_copies(impute_energy(raw, stations, hot_from=raw.select("station_id")), counted=raw)


def clean_sessions(raw: DataFrame, stations: DataFrame, keep_landed_on: bool = False,
                   steps: DataFrame | None = None) -> DataFrame:
    """The cleaned session table: one row per surviving session_id.

    The result is that of these steps in order: first copy by export_seq; drop unparseable
    starts; payment label; non-negative cost; energy imputation; drop NULL or non-positive
    durations; session date and hour.  ``steps`` are the stored ``session_steps`` of
    ``raw``, if there are any.
    """
    usable = F.col("start_ts").isNotNull() & (F.col("duration_min") > 0)
    if steps is None:
        imputed = imputed_first_copies(_with_start_ts(raw), stations).where(usable)
    else:
        imputed = impute_energy(steps.where(usable), stations, hot_from=raw.select("station_id"))
    cols = [
        "session_id", "station_id", "city_key", F.col("start_ts").alias("start_time"), "duration_min", "energy_kwh",
        F.abs("cost_eur").alias("cost_eur"), "connector_type", normalize_label("payment_method").alias("payment_method"),
        F.to_date("start_ts").alias("session_date"),
        F.hour("start_ts").cast("int").alias("session_hour"),
    ]
    if keep_landed_on:
        cols.append("landed_on")
    return imputed.select(*cols)


def session_quality_counts(raw: DataFrame, steps: DataFrame | None = None) -> DataFrame:
    """Sequential session fix counts as (metric, value) rows, one aggregate pass after dedup.

    Each count sees only rows that survived the earlier steps; a NULL duration
    is dropped but not counted, and failed imputations still count as missing.
    """
    raw_count = raw.agg(F.count(F.lit(1)).cast("bigint").alias("sessions_raw"))
    steps = session_steps(raw) if steps is None else steps
    ok = F.col("start_ts").isNotNull()
    counts = steps.agg(
        F.count(F.lit(1)).alias("_deduped"),
        F.count_if(~ok).alias("sessions_unparseable_dropped"),
        F.count_if(ok & (F.col("cost_eur") < 0)).alias("sessions_sign_fixed"),
        F.count_if(ok & F.col("energy_kwh").isNull()).alias("sessions_energy_missing"),
        F.count_if(ok & (F.col("duration_min") <= 0)).alias("sessions_nonpositive_duration_dropped"),
        F.count_if(ok & (F.col("duration_min") > 0)).alias("sessions_clean"),
    )
    names = ["sessions_unparseable_dropped", "sessions_sign_fixed", "sessions_energy_missing",
             "sessions_nonpositive_duration_dropped", "sessions_clean"]
    raw_long = _long(raw_count, ["sessions_raw"])
    dedup_long = _long(counts, ["_deduped"] + names)
    removed = (attach_single_row(raw_long.withColumnRenamed("value", "_raw").drop("metric"),
                                 dedup_long.where("metric = '_deduped'").drop("metric"))
               .select(F.lit("sessions_duplicates_removed").alias("metric"),
                       (F.col("_raw") - F.col("value")).alias("value")))
    return raw_long.unionByName(removed).unionByName(dedup_long.where("metric != '_deduped'"))


def _long(wide: DataFrame, names: list[str]) -> DataFrame:
    wide = wide.select(*[F.col(n).cast("bigint").alias(n) for n in names])
    return wide.unpivot([], names, "metric", "value")


def station_quality_counts(union: DataFrame, clean: DataFrame) -> DataFrame:
    """Station rows before and after dedup and the cities covered, as (metric, value) rows."""
    before = union.agg(F.count(F.lit(1)).alias("stations_raw"))
    after = clean.agg(F.count(F.lit(1)).alias("stations_clean"),
                      F.count_distinct("city_key").alias("cities_covered"))
    removed = attach_single_row(before, after).select(
        (F.col("stations_raw") - F.col("stations_clean")).alias("stations_duplicates_removed"))
    return (_long(before, ["stations_raw"]).unionByName(_long(removed, ["stations_duplicates_removed"]))
            .unionByName(_long(after, ["stations_clean", "cities_covered"])))


QUALITY_METRICS = ["stations_raw", "stations_duplicates_removed", "stations_clean", "sessions_raw",
                   "sessions_duplicates_removed", "sessions_unparseable_dropped", "sessions_sign_fixed",
                   "sessions_energy_missing", "sessions_nonpositive_duration_dropped", "sessions_clean",
                   "cities_covered"]


def data_quality_report(station_union_df: DataFrame, clean_stations_df: DataFrame,
                        raw_sessions: DataFrame, steps: DataFrame | None = None) -> DataFrame:
    """One (metric, value) row per cleaning count, in cleaning order."""
    rows = station_quality_counts(station_union_df, clean_stations_df).unionByName(
        session_quality_counts(raw_sessions, steps))
    order = F.array_position(F.array(*[F.lit(m) for m in QUALITY_METRICS]), F.col("metric"))
    return rows.orderBy(order).select("metric", "value")
