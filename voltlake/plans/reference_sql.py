"""DuckDB statements of what the core jobs return, over views named after the raw tables.

They restate the cleaning chain, the star schema and the marts in plain SQL,
independently of the Spark plans, so tests can compare the two on the same
input.  Exact decimal results (means, ratios, imputed energy) are rounded with
integer arithmetic here, because DuckDB divides decimals as doubles.
"""

from __future__ import annotations

# Whole-value spelling fixes applied after letter-run title casing.
_OVERRIDES = {"Chademo": "CHAdeMO", "Ccs": "CCS", "Rfid Card": "RFID Card"}

_POI_SPEC = ('[{"ID":"BIGINT","AddressInfo":{"Title":"VARCHAR","Latitude":"DOUBLE","Longitude":"DOUBLE"},'
             '"OperatorInfo":{"Title":"VARCHAR"},'
             '"Connections":[{"ConnectionType":{"Title":"VARCHAR"},"PowerKW":"DOUBLE"}]}]')
_WEATHER_SPEC = ('{"daily":{"time":["VARCHAR"],"temperature_2m_mean":["DOUBLE"],'
                 '"precipitation_sum":["DOUBLE"]}}')


def normalize_sql(col: str) -> str:
    """Trim, title-case every letter run, then the whole-value overrides."""
    titled = (f"array_to_string(list_transform(regexp_extract_all(trim({col}), '[A-Za-z]+|[^A-Za-z]+'), "
              f"lambda r: upper(r[1]) || lower(r[2:])), '')")
    cases = " ".join(f"WHEN {titled} = '{k}' THEN '{v}'" for k, v in _OVERRIDES.items())
    return f"(CASE WHEN {col} IS NULL THEN NULL {cases} ELSE {titled} END)"


def parse_sql(col: str) -> str:
    iso = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
    day_first = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"
    iso_text = (f"regexp_extract({col}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) || ' ' || "
                f"regexp_extract({col}, '[ T](\\d{{2}}:\\d{{2}}:\\d{{2}})', 1) || "
                f"coalesce(substr(nullif(regexp_extract({col}, '(\\.\\d+)$', 1), ''), 1, 7), '')")
    return (f"(CASE WHEN contains({col}, '/') THEN "
            f"(CASE WHEN regexp_matches({col}, '{day_first}') THEN try_strptime({col}, '%d/%m/%Y %H:%M') END) "
            f"WHEN regexp_matches({col}, '{iso}') THEN TRY_CAST({iso_text} AS TIMESTAMP) END)")


def half_up_div(num: str, den: str, scale_pow10: int = 1) -> str:
    """round(num / den, s) half away from zero, exactly, for integer num and den; returns DOUBLE.

    ``scale_pow10`` is 10^s.
    """
    n = f"(CAST({num} AS HUGEINT) * {scale_pow10})"
    d = f"CAST({den} AS HUGEINT)"
    mag = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * {mag} / {float(scale_pow10)} END)"


def half_even_div(num: str, den: str, scale_pow10: int) -> str:
    """round(num / den, s) half to even, exactly, for integer num and positive den; returns DOUBLE."""
    n = f"abs(CAST({num} AS HUGEINT) * {scale_pow10})"
    d = f"CAST({den} AS HUGEINT)"
    q, r = f"({n} // {d})", f"({n} % {d})"
    bump = f"(CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(sign(CAST({num} AS HUGEINT)) * ({q} + {bump}) / {float(scale_pow10)})"


_STATIONS = f"""
poi_raw AS (
  SELECT city_key, page, fetched_at,
         unnest(CASE WHEN json_valid(body) AND json_type(body::JSON) = 'ARRAY'
                     THEN from_json(body, '{_POI_SPEC}') END) AS e
  FROM poi_pages
),
directory AS (
  SELECT 'OCM-' || CAST(p.e.ID AS VARCHAR) AS station_id,
         coalesce(p.e.AddressInfo.Title, p.city_key || '-station') AS station_name,
         p.city_key,
         coalesce(p.e.OperatorInfo.Title, 'Unknown Operator') AS operator,
         coalesce(CAST(p.e.AddressInfo.Latitude AS DECIMAL(9,5)), c.latitude) AS latitude,
         coalesce(CAST(p.e.AddressInfo.Longitude AS DECIMAL(9,5)), c.longitude) AS longitude,
         CAST(greatest(coalesce(len(p.e.Connections), 0), 1) AS INTEGER) AS num_connectors,
         coalesce(p.e.Connections[1].ConnectionType.Title, 'Type 2') AS connector_type,
         CAST(trunc(CASE WHEN coalesce(list_max(list_transform(p.e.Connections, lambda x: coalesce(x.PowerKW, 0))), 0) > 0
                   THEN list_max(list_transform(p.e.Connections, lambda x: coalesce(x.PowerKW, 0)))
                   ELSE 22 END) AS INTEGER) AS power_kw,
         'openchargemap_api' AS data_source, p.fetched_at, p.page
  FROM poi_raw p LEFT JOIN ev_cities c ON p.city_key = c.city_key
  WHERE p.e.ID IS NOT NULL
),
registry AS (
  SELECT station_id, station_name, city_key, operator, latitude, longitude, num_connectors, connector_type,
         power_kw, source AS data_source, CAST(NULL AS TIMESTAMP) AS fetched_at, CAST(NULL AS INTEGER) AS page
  FROM charge_points
  WHERE city_key IS NULL OR city_key NOT IN (SELECT city_key FROM directory WHERE city_key IS NOT NULL)
),
station_union AS (SELECT * FROM directory UNION ALL SELECT * FROM registry),
stations AS (
  SELECT station_id, station_name, city_key, trim(operator) AS operator, latitude, longitude, num_connectors,
         {normalize_sql('connector_type')} AS connector_type, power_kw, data_source
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id
                                     ORDER BY fetched_at DESC NULLS LAST, page DESC NULLS LAST) AS rn
        FROM station_union)
  WHERE rn = 1
)"""

_WEATHER = f"""
wx_parsed AS (
  SELECT city_key, CASE WHEN json_valid(body) THEN from_json(body, '{_WEATHER_SPEC}') END AS d
  FROM weather_feeds
),
wx_pos AS (
  SELECT city_key, d, unnest(range(1, len(d.daily.time) + 1)) AS i
  FROM wx_parsed WHERE d.daily.time IS NOT NULL
),
wx_api AS (
  SELECT city_key, TRY_CAST(d.daily.time[i] AS DATE) AS date,
         CAST(round(d.daily.temperature_2m_mean[i], 1) AS DECIMAL(5,1)) AS temp_avg_c,
         CAST(round(d.daily.precipitation_sum[i], 1) AS DECIMAL(6,1)) AS precipitation_mm,
         'open_meteo_api' AS source
  FROM wx_pos
),
wx_union AS (
  SELECT * FROM wx_api
  UNION ALL
  SELECT city_key, date, temp_avg_c, precipitation_mm, source FROM weather_daily
  WHERE city_key NOT IN (SELECT city_key FROM wx_api WHERE city_key IS NOT NULL)
),
wx_points AS (
  SELECT city_key, date, max(CAST(temp_avg_c AS DOUBLE)) AS v,
         row_number() OVER (PARTITION BY city_key ORDER BY date) AS pos
  FROM wx_union GROUP BY city_key, date
),
wx_known AS (
  SELECT *,
    last_value(v IGNORE NULLS) OVER up AS pv,
    last_value(CASE WHEN v IS NOT NULL THEN pos END IGNORE NULLS) OVER up AS pp,
    first_value(v IGNORE NULLS) OVER down AS nv,
    first_value(CASE WHEN v IS NOT NULL THEN pos END IGNORE NULLS) OVER down AS np
  FROM wx_points
  WINDOW up AS (PARTITION BY city_key ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         down AS (PARTITION BY city_key ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
wx_filled AS (
  SELECT city_key, date,
         CASE WHEN v IS NOT NULL THEN v WHEN pv IS NULL THEN nv WHEN nv IS NULL THEN pv
              ELSE pv + (nv - pv) * (pos - pp) / (np - pp) END AS t
  FROM wx_known
),
weather AS (
  SELECT u.city_key, u.date, coalesce(CAST(u.temp_avg_c AS DOUBLE), f.t) AS temp_avg_c, u.precipitation_mm, u.source
  FROM wx_union u LEFT JOIN wx_filled f ON u.city_key = f.city_key AND u.date = f.date
)"""

_ESTIMATE_A = "(CAST(duration_min * 10 AS BIGINT) * power_kw * 85)"   # 600 x estimate in hundredths

_SESSIONS = f"""
first_copy AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY export_seq) AS rn
                              FROM charge_sessions) WHERE rn = 1
),
parsed AS (SELECT *, {parse_sql('start_time')} AS ts FROM first_copy),
imputed AS (
  SELECT f.*, s.power_kw,
    CASE WHEN f.energy_kwh IS NOT NULL THEN f.energy_kwh
         WHEN s.power_kw IS NULL OR f.duration_min IS NULL THEN NULL
         WHEN {_ESTIMATE_A} > 5700000 THEN CAST(95 AS DECIMAL(8,2))
         ELSE CAST({half_even_div(_ESTIMATE_A, '600', 1)} / 100 AS DECIMAL(8,2)) END AS energy_fill
  FROM parsed f LEFT JOIN stations s ON f.station_id = s.station_id
),
sessions AS (
  SELECT session_id, station_id, city_key, ts AS start_time, duration_min, energy_fill AS energy_kwh,
         abs(cost_eur) AS cost_eur, connector_type, {normalize_sql('payment_method')} AS payment_method,
         CAST(ts AS DATE) AS session_date, CAST(hour(ts) AS INTEGER) AS session_hour
  FROM imputed
  WHERE ts IS NOT NULL AND duration_min > 0
)"""

_WAREHOUSE = f"""
dim_station AS (
  SELECT s.station_id, s.station_name, s.city_key, c.city_name, c.country, c.country_code, c.region,
         s.operator, s.latitude, s.longitude, s.num_connectors, s.connector_type, s.power_kw,
         CASE WHEN s.power_kw >= 150 THEN 'Ultra-Fast (150kW+)' WHEN s.power_kw >= 50 THEN 'Fast (50-149kW)'
              ELSE 'Standard (<50kW)' END AS charger_class, s.data_source
  FROM stations s LEFT JOIN ev_cities c ON s.city_key = c.city_key
),
fct AS (
  SELECT x.session_id, x.station_id, d.city_key, d.country_code, d.region, d.operator, d.charger_class,
         x.session_date, x.session_hour, x.start_time, x.duration_min, x.energy_kwh, x.cost_eur,
         CAST(CASE WHEN x.energy_kwh <> 0 THEN
              {half_up_div('x.cost_eur * 100', 'x.energy_kwh * 100', 10000)} END AS DECIMAL(12,4))
           AS effective_price_eur_per_kwh,
         CAST({half_up_div('p.price_eur_per_mwh * 100', '100000', 10000)} AS DECIMAL(12,4))
           AS wholesale_price_eur_per_kwh,
         x.connector_type, x.payment_method
  FROM sessions x
  LEFT JOIN dim_station d ON x.station_id = d.station_id
  LEFT JOIN power_prices p ON d.country_code = p.country_code AND x.session_date = p.date
),
station_utilization AS (
  SELECT a.station_id, d.city_key, d.city_name, d.country, d.country_code, d.charger_class, a.session_date,
         a.sessions_count, a.total_energy_kwh, a.total_revenue_eur,
         CAST({half_up_div('a.minutes_x10', 'a.n_dur', 1)} / 10 AS DECIMAL(10,1)) AS avg_duration_min,
         CAST(CASE WHEN d.num_connectors IS NULL OR d.num_connectors = 0 THEN 1
                   ELSE least({half_up_div('a.minutes_x10 * 1000', '1440 * d.num_connectors', 1)} / 10000, 1)
              END AS DECIMAL(10,4)) AS utilization_rate
  FROM (SELECT station_id, session_date, count(*) AS sessions_count,
               CAST(sum(energy_kwh) AS DECIMAL(18,2)) AS total_energy_kwh,
               CAST(sum(cost_eur) AS DECIMAL(18,2)) AS total_revenue_eur,
               sum(CAST(duration_min * 10 AS BIGINT)) AS minutes_x10, count(duration_min) AS n_dur
        FROM fct GROUP BY station_id, session_date) a
  LEFT JOIN dim_station d ON a.station_id = d.station_id
),
panel_demand AS (
  SELECT city_key, session_date AS date, count(*) AS n, sum(energy_kwh) AS e, sum(cost_eur) AS r
  FROM fct WHERE city_key IS NOT NULL GROUP BY city_key, session_date
),
dim_date AS (
  SELECT CAST(d AS DATE) AS date_day, CAST(isodow(d) AS INTEGER) AS day_of_week, isodow(d) >= 6 AS is_weekend
  FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
),
city_daily_demand AS (
  SELECT sp.city_key, c.city_name, c.country, c.country_code, sp.date, dd.day_of_week, dd.is_weekend,
         CAST(coalesce(pd.n, 0) AS BIGINT) AS sessions_count,
         CAST(coalesce(pd.e, 0) AS DECIMAL(18,2)) AS total_energy_kwh,
         CAST(coalesce(pd.r, 0) AS DECIMAL(18,2)) AS total_revenue_eur,
         w.temp_avg_c, w.precipitation_mm, t.congestion_index, p.price_eur_per_mwh
  FROM (SELECT DISTINCT city_key, date FROM weather) sp
  LEFT JOIN panel_demand pd ON sp.city_key = pd.city_key AND sp.date = pd.date
  LEFT JOIN ev_cities c ON sp.city_key = c.city_key
  LEFT JOIN dim_date dd ON sp.date = dd.date_day
  LEFT JOIN weather w ON sp.city_key = w.city_key AND sp.date = w.date
  LEFT JOIN road_traffic t ON sp.city_key = t.city_key AND sp.date = t.date
  LEFT JOIN power_prices p ON c.country_code = p.country_code AND sp.date = p.date
)"""


def _with(*blocks: str) -> str:
    return "WITH " + ",".join(b.strip().rstrip(",") for b in blocks) + "\n"


DEDUP_KEEP_FIRST_SQL = _with(_SESSIONS.split("parsed AS")[0].rstrip().rstrip(",")) + "SELECT * FROM first_copy"

NORMALIZE_CATEGORY_SQL = f"""
SELECT "column", raw_label, {normalize_sql('raw_label')} AS normalized FROM (
  SELECT DISTINCT 'payment_method' AS "column", payment_method AS raw_label FROM charge_sessions
  WHERE payment_method IS NOT NULL
  UNION
  SELECT DISTINCT 'connector_type', connector_type FROM charge_points WHERE connector_type IS NOT NULL)
"""

PARSE_MIXED_TIMESTAMP_SQL = f"""
SELECT start_time, {parse_sql('start_time')} AS parsed FROM (SELECT DISTINCT start_time FROM charge_sessions)
"""

FLATTEN_STATION_PAYLOADS_SQL = _with(_STATIONS.split("registry AS")[0]) + """
SELECT station_id, station_name, city_key, operator, latitude, longitude, num_connectors, connector_type,
       power_kw, data_source FROM directory"""

STATION_MASTER_SQL = _with(_STATIONS) + "SELECT * FROM stations"

UNNEST_WEATHER_PAYLOADS_SQL = _with(_WEATHER.split("wx_union AS")[0]) + "SELECT * FROM wx_api"

WEATHER_MASTER_SQL = _with(_WEATHER) + "SELECT * FROM weather"

CLEAN_SESSIONS_SQL = _with(_STATIONS, _SESSIONS) + "SELECT * FROM sessions"

IMPUTE_ENERGY_SQL = _with(_STATIONS, _SESSIONS) + """
SELECT session_id, energy_fill AS energy_kwh, (energy_kwh IS NULL AND energy_fill IS NOT NULL) AS imputed
FROM imputed"""

DIM_STATION_SQL = _with(_STATIONS, _SESSIONS, _WAREHOUSE) + "SELECT * FROM dim_station"

FCT_CHARGING_SESSIONS_SQL = _with(_STATIONS, _SESSIONS, _WAREHOUSE) + "SELECT * FROM fct"

STATION_UTILIZATION_SQL = _with(_STATIONS, _SESSIONS, _WAREHOUSE) + "SELECT * FROM station_utilization"

CITY_DAILY_DEMAND_SQL = _with(_STATIONS, _WEATHER, _SESSIONS, _WAREHOUSE) + "SELECT * FROM city_daily_demand"

REGIONAL_DEMAND_MONTHLY_SQL = _with(_STATIONS, _SESSIONS, _WAREHOUSE) + f"""
SELECT country_code, city_key, month, sessions_count, total_energy_kwh, total_revenue_eur,
       CAST({half_up_div('e_x100', 'n_e', 1)} / 100 AS DECIMAL(10,2)) AS avg_energy_kwh_per_session,
       CAST({half_up_div('d_x10', 'n_d', 1)} / 10 AS DECIMAL(10,1)) AS avg_duration_min,
       active_stations
FROM (SELECT country_code, city_key, CAST(date_trunc('month', session_date) AS DATE) AS month,
             count(*) AS sessions_count, CAST(sum(energy_kwh) AS DECIMAL(18,2)) AS total_energy_kwh,
             CAST(sum(cost_eur) AS DECIMAL(18,2)) AS total_revenue_eur,
             sum(CAST(energy_kwh * 100 AS BIGINT)) AS e_x100, count(energy_kwh) AS n_e,
             sum(CAST(duration_min * 10 AS BIGINT)) AS d_x10, count(duration_min) AS n_d,
             count(DISTINCT station_id) AS active_stations
      FROM fct GROUP BY ALL)"""

EV_MARKET_GROWTH_SQL = f"""
WITH m AS (
  SELECT country_code, month,
         CAST(coalesce(sum(CASE WHEN ev_type = 'BEV' THEN registrations END), 0) AS BIGINT) AS bev_registrations,
         CAST(coalesce(sum(CASE WHEN ev_type = 'PHEV' THEN registrations END), 0) AS BIGINT) AS phev_registrations,
         CAST(sum(registrations) AS BIGINT) AS total_registrations
  FROM ev_registrations GROUP BY country_code, month
), l AS (
  SELECT *, lag(total_registrations) OVER (PARTITION BY country_code ORDER BY month) AS prev,
         CAST(sum(total_registrations) OVER (PARTITION BY country_code ORDER BY month
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_registrations
  FROM m
)
SELECT country_code, month, bev_registrations, phev_registrations, total_registrations, cumulative_registrations,
       CAST(CASE WHEN prev <> 0 THEN {half_up_div('100 * (total_registrations - prev)', 'prev', 10)} END
            AS DECIMAL(10,1)) AS mom_growth_pct
FROM l"""

HEADLINE_METRICS_SQL = _with(_STATIONS, _SESSIONS, _WAREHOUSE) + """
SELECT count(*) AS sessions, count(DISTINCT station_id) AS stations, count(DISTINCT city_key) AS cities,
       CAST(sum(energy_kwh) AS DECIMAL(18,2)) AS total_energy_kwh,
       CAST(sum(cost_eur) AS DECIMAL(18,2)) AS total_revenue_eur
FROM fct"""

BUSIEST_HOURS_SQL = _with(_STATIONS, _SESSIONS, _WAREHOUSE) + """
SELECT session_hour, count(*) AS sessions, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS hour_rank
FROM fct WHERE session_hour IS NOT NULL GROUP BY session_hour"""

CHECK_NOT_NULL_SQL = """
SELECT DISTINCT ON (export_seq, column_name) export_seq, session_id, column_name FROM (
  SELECT export_seq, session_id, 'station_id' AS column_name FROM charge_sessions WHERE station_id IS NULL
  UNION ALL SELECT export_seq, session_id, 'city_key' FROM charge_sessions WHERE city_key IS NULL
  UNION ALL SELECT export_seq, session_id, 'duration_min' FROM charge_sessions WHERE duration_min IS NULL
  UNION ALL SELECT export_seq, session_id, 'energy_kwh' FROM charge_sessions WHERE energy_kwh IS NULL
  UNION ALL SELECT export_seq, session_id, 'cost_eur' FROM charge_sessions WHERE cost_eur IS NULL
  UNION ALL SELECT export_seq, session_id, 'payment_method' FROM charge_sessions WHERE payment_method IS NULL)"""

REGISTRATION_MEASURES_SQL = """
WITH m AS (
  SELECT country_code, month, CAST(sum(registrations) AS BIGINT) AS total_registrations,
         sum(CASE WHEN ev_type = 'BEV' THEN registrations END) AS bev
  FROM ev_registrations GROUP BY country_code, month
)
SELECT a.country_code, a.month, a.total_registrations,
       CASE WHEN a.total_registrations <> 0 THEN coalesce(a.bev, 0) / a.total_registrations END AS bev_share,
       CASE WHEN b.total_registrations <> 0
            THEN (a.total_registrations - b.total_registrations) / b.total_registrations END AS registrations_mom
FROM m a LEFT JOIN m b ON a.country_code IS NOT DISTINCT FROM b.country_code
                       AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""


_CORE = _with(_STATIONS, _WEATHER, _SESSIONS, _WAREHOUSE)

FAST_CHARGER_SESSIONS_SQL = _CORE + """
SELECT * FROM fct WHERE charger_class IS NOT NULL AND charger_class <> 'Standard (<50kW)'"""

SESSION_MEASURES_SQL = _CORE + """
SELECT country_code, month, total_sessions, total_energy, total_revenue,
       CASE WHEN total_sessions <> 0 THEN total_energy / total_sessions END AS avg_session_energy,
       avg_session_duration,
       CASE WHEN total_energy <> 0 THEN total_revenue / total_energy END AS avg_effective_price,
       CASE WHEN total_sessions <> 0 THEN weekend_sessions / total_sessions END AS weekend_session_share,
       active_stations,
       CASE WHEN active_stations <> 0 THEN total_sessions / active_stations END AS sessions_per_station
FROM (SELECT country_code, CAST(date_trunc('month', session_date) AS DATE) AS month,
             count(DISTINCT session_id) AS total_sessions, sum(CAST(energy_kwh AS DOUBLE)) AS total_energy,
             sum(CAST(cost_eur AS DOUBLE)) AS total_revenue, avg(CAST(duration_min AS DOUBLE)) AS avg_session_duration,
             count(DISTINCT CASE WHEN isodow(session_date) >= 6 THEN session_id END) AS weekend_sessions,
             count(DISTINCT station_id) AS active_stations
      FROM fct GROUP BY ALL)"""

SESSIONS_YOY_SQL = _CORE + """
, m AS (SELECT city_key, CAST(date_trunc('month', session_date) AS DATE) AS month,
               count(DISTINCT session_id) AS sessions FROM fct GROUP BY ALL)
SELECT a.city_key, a.month, a.sessions, coalesce(b.sessions, 0) AS prior_year_sessions,
       CASE WHEN coalesce(b.sessions, 0) <> 0 THEN (a.sessions - b.sessions) / b.sessions END AS sessions_yoy
FROM m a LEFT JOIN m b ON a.city_key IS NOT DISTINCT FROM b.city_key
                       AND b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)"""

UTILIZATION_MEASURES_SQL = _CORE + """
SELECT city_key, avg(CAST(utilization_rate AS DOUBLE)) AS avg_utilization,
       max(CAST(utilization_rate AS DOUBLE)) AS peak_utilization,
       count(DISTINCT CASE WHEN utilization_rate < 0.2 THEN station_id END) AS underutilized_stations
FROM station_utilization GROUP BY city_key"""

CONTEXT_MEASURES_SQL = _CORE + """
, t AS (SELECT c.country_code, CAST(date_trunc('month', w.date) AS DATE) AS month, avg(w.temp_avg_c) AS avg_temperature
        FROM weather w JOIN ev_cities c ON w.city_key = c.city_key GROUP BY ALL),
  g AS (SELECT c.country_code, CAST(date_trunc('month', r.date) AS DATE) AS month,
               avg(CAST(r.congestion_index AS DOUBLE)) AS avg_congestion
        FROM road_traffic r JOIN ev_cities c ON r.city_key = c.city_key GROUP BY ALL),
  p AS (SELECT country_code, CAST(date_trunc('month', date) AS DATE) AS month,
               avg(CAST(price_eur_per_mwh AS DOUBLE)) AS avg_wholesale_price FROM power_prices GROUP BY ALL),
  k AS (SELECT country_code, month FROM t UNION SELECT country_code, month FROM g
        UNION SELECT country_code, month FROM p)
SELECT k.country_code, k.month, t.avg_temperature, g.avg_congestion, p.avg_wholesale_price
FROM k LEFT JOIN t ON k.country_code IS NOT DISTINCT FROM t.country_code AND k.month = t.month
       LEFT JOIN g ON k.country_code IS NOT DISTINCT FROM g.country_code AND k.month = g.month
       LEFT JOIN p ON k.country_code IS NOT DISTINCT FROM p.country_code AND k.month = p.month"""

COLD_DAY_SESSIONS_SQL = _CORE + """
SELECT f.city_key, count(DISTINCT CASE WHEN c.city_key IS NOT NULL THEN f.session_id END) AS cold_day_sessions
FROM fct f LEFT JOIN (SELECT DISTINCT city_key, date FROM weather WHERE temp_avg_c < 5) c
  ON f.city_key = c.city_key AND f.session_date = c.date
WHERE f.city_key IS NOT NULL GROUP BY f.city_key"""

CITY_UTILIZATION_RANKING_SQL = _CORE + """
SELECT CAST(row_number() OVER (ORDER BY avg_utilization DESC NULLS LAST, city_name ASC NULLS LAST) AS INTEGER) AS rank,
       city_name, avg_utilization
FROM (SELECT city_name, avg(CAST(utilization_rate AS DOUBLE)) AS avg_utilization FROM station_utilization
      GROUP BY city_name)"""

_SUMMARY = """
, summary AS (
  SELECT d.station_id, d.city_key, d.city_name, d.station_name, d.operator, d.latitude, d.longitude, d.power_kw,
         d.num_connectors, CAST(coalesce(u.n, 0) AS BIGINT) AS total_sessions, coalesce(u.r, 0.0) AS avg_utilization
  FROM dim_station d LEFT JOIN (SELECT station_id, sum(sessions_count) AS n, avg(CAST(utilization_rate AS DOUBLE)) AS r
                                FROM station_utilization WHERE station_id IS NOT NULL GROUP BY station_id) u
    ON d.station_id = u.station_id
)"""

STATION_SUMMARY_SQL = _CORE + _SUMMARY + " SELECT * FROM summary"

UNDERUTILIZED_LEADERBOARD_SQL = _CORE + _SUMMARY + """
SELECT CAST(row_number() OVER (ORDER BY avg_utilization, total_sessions, station_id) AS INTEGER) AS rank,
       station_id, city_key, total_sessions, avg_utilization
FROM summary ORDER BY avg_utilization, total_sessions, station_id LIMIT 10"""

STATION_MAP_LAYER_SQL = _CORE + _SUMMARY + """
SELECT station_id, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
       3 + least(total_sessions / 40.0, 6) AS radius,
       station_id || ' (' || coalesce(city_name, '') || ') - ' || CAST(total_sessions AS VARCHAR) || ' sessions' AS label
FROM summary"""

DEMAND_WEIGHTS_SQL = _CORE + _SUMMARY + """
, per_city AS (SELECT city_key, min(total_sessions + 1) AS m, count(*) AS n,
                      count(DISTINCT (latitude, longitude)) AS pts
               FROM summary WHERE city_key IS NOT NULL GROUP BY city_key)
SELECT s.station_id, s.city_key, CAST(ceil((s.total_sessions + 1) / p.m) AS BIGINT) AS weight,
       CAST(least(greatest(p.n // 4, 2), p.pts) AS INTEGER) AS k
FROM summary s JOIN per_city p ON s.city_key = p.city_key"""

_DISTANCE = """2 * 6371.0 * asin(sqrt(pow(sin(radians(CAST({lat2} AS DOUBLE) - CAST({lat1} AS DOUBLE)) / 2), 2)
      + cos(radians(CAST({lat1} AS DOUBLE))) * cos(radians(CAST({lat2} AS DOUBLE)))
      * pow(sin(radians(CAST({lon2} AS DOUBLE) - CAST({lon1} AS DOUBLE)) / 2), 2)))"""

STATION_CENTRE_DISTANCE_SQL = _CORE + f"""
SELECT d.station_id, d.city_key,
       {_DISTANCE.format(lat1='d.latitude', lon1='d.longitude', lat2='c.latitude', lon2='c.longitude')} AS distance_km
FROM dim_station d LEFT JOIN ev_cities c ON d.city_key = c.city_key"""

NEAREST_STATION_SQL = _CORE + _SUMMARY + f"""
SELECT city_key, arg_min(station_id, (dist, station_id)) AS nearest_station_id, min(dist) AS nearest_km
FROM (SELECT s.city_key, s.station_id,
             {_DISTANCE.format(lat1='s.latitude', lon1='s.longitude', lat2='c.latitude', lon2='c.longitude')} AS dist
      FROM summary s JOIN ev_cities c ON s.city_key = c.city_key)
GROUP BY city_key"""

TOP_CITIES_SQL = _CORE + """
SELECT CAST(row_number() OVER (ORDER BY total_sessions DESC, city_key) AS INTEGER) AS rank, city_key, total_sessions
FROM (SELECT city_key, CAST(sum(s) AS BIGINT) AS total_sessions
      FROM (SELECT city_key, date, max(sessions_count) AS s FROM city_daily_demand GROUP BY ALL) GROUP BY city_key)
ORDER BY total_sessions DESC, city_key LIMIT 2"""

ROLLING_MEAN_DEMAND_SQL = _CORE + """
SELECT city_key, date, sessions_count,
       CASE WHEN count(*) OVER w = 7 THEN avg(CAST(sessions_count AS DOUBLE)) OVER w END AS rolling_7d_mean
FROM (SELECT city_key, date, max(sessions_count) AS sessions_count FROM city_daily_demand GROUP BY ALL)
WINDOW w AS (PARTITION BY city_key ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

MEDIAN_CONGESTION_SQL = _CORE + """
SELECT median(CAST(congestion_index AS DOUBLE)) AS median_congestion FROM city_daily_demand"""

DRIVER_FEATURES_SQL = _CORE + """
SELECT city_key, date, sessions_count, CAST(temp_avg_c AS DOUBLE) AS temp_avg_c,
       coalesce(CAST(precipitation_mm AS DOUBLE), 0.0) AS precipitation_mm,
       CAST(congestion_index AS DOUBLE) AS congestion_index, CAST(is_weekend AS INTEGER) AS is_weekend,
       greatest(10 - CAST(temp_avg_c AS DOUBLE), 0.0) AS cold_deg
FROM city_daily_demand
WHERE temp_avg_c IS NOT NULL AND congestion_index IS NOT NULL AND is_weekend IS NOT NULL"""

DRIVER_CORRELATION_SQL = "WITH feats AS (" + DRIVER_FEATURES_SQL.replace("WITH ", "SELECT * FROM (WITH ", 1) + """))
SELECT count(*) AS n_obs, corr(congestion_index, CAST(is_weekend AS DOUBLE)) AS correlation FROM feats"""

_SERIES = """
, series_values AS (SELECT city_key, date, max(sessions_count) AS v FROM city_daily_demand GROUP BY ALL),
  series AS (
    SELECT b.city_key, CAST(d AS DATE) AS date, CAST(coalesce(v.v, 0) AS BIGINT) AS sessions_count,
           v.v IS NULL AS filled
    FROM (SELECT city_key, min(date) AS lo, max(date) AS hi FROM series_values GROUP BY city_key) b,
         range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
    LEFT JOIN series_values v ON v.city_key = b.city_key AND v.date = CAST(t.d AS DATE)
  ),
  tail AS (SELECT *, row_number() OVER (PARTITION BY city_key ORDER BY date DESC) - 1 AS j,
                  count(*) OVER (PARTITION BY city_key) AS len, max(date) OVER (PARTITION BY city_key) AS last
           FROM series),
  steps AS (SELECT city_key, any_value(last) AS last, any_value(len) AS len FROM tail GROUP BY city_key)"""

REGULARIZE_DAILY_SQL = _CORE + _SERIES + " SELECT city_key, date, sessions_count, filled FROM series"

SEASONAL_NAIVE_SQL = _CORE + _SERIES + """
SELECT s.city_key, CAST(h AS INTEGER) AS step, CAST(s.last + CAST(h AS INTEGER) AS DATE) AS date,
       CAST(t.sessions_count AS DOUBLE) AS forecast_sessions
FROM steps s, range(1, 31) r(h)
JOIN tail t ON t.city_key = s.city_key AND t.j = 6 - (h - 1) % 7
WHERE s.len >= 7"""

WEEKDAY_MEAN_FORECAST_SQL = _CORE + _SERIES + """
SELECT s.city_key, CAST(h AS INTEGER) AS step, CAST(s.last + CAST(h AS INTEGER) AS DATE) AS date,
       avg(CAST(t.sessions_count AS DOUBLE)) AS forecast_sessions
FROM steps s, range(1, 31) r(h)
JOIN tail t ON t.city_key = s.city_key AND t.j < 28 AND t.j % 7 = 6 - (h - 1) % 7
WHERE s.len >= 28 GROUP BY s.city_key, h, s.last"""

FLAT_MEAN_FORECAST_SQL = _CORE + _SERIES + """
SELECT s.city_key, CAST(h AS INTEGER) AS step, CAST(s.last + CAST(h AS INTEGER) AS DATE) AS date, m.mean AS forecast_sessions
FROM steps s, range(1, 31) r(h)
JOIN (SELECT city_key, avg(CAST(sessions_count AS DOUBLE)) AS mean FROM tail WHERE j < 28 GROUP BY city_key) m
  ON m.city_key = s.city_key
WHERE s.len >= 28"""

ROLLING_ORIGIN_SPLITS_SQL = _CORE + _SERIES + """
SELECT b.city_key, CAST(b.s + CAST(t - 1 AS INTEGER) AS DATE) AS origin, CAST(t AS INTEGER) AS train_days,
       b.s AS train_start, CAST(b.s + CAST(t AS INTEGER) AS DATE) AS test_start,
       CAST(b.s + CAST(t + 29 AS INTEGER) AS DATE) AS test_end
FROM (SELECT city_key, min(date) AS s, count(*) AS n FROM series GROUP BY city_key) b, range(365, 100000, 30) r(t)
WHERE t + 30 <= b.n"""

CHECK_UNIQUE_SQL = _CORE + """
SELECT 'charge_sessions.session_id' AS "check", session_id AS key_value, count(*) AS occurrences
FROM charge_sessions WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1
UNION ALL
SELECT 'charge_points.station_id', station_id, count(*) FROM charge_points WHERE station_id IS NOT NULL
GROUP BY station_id HAVING count(*) > 1
UNION ALL
SELECT 'city_daily_demand.city_key,date', city_key || '|' || strftime(date, '%Y-%m-%d'), count(*)
FROM city_daily_demand WHERE city_key IS NOT NULL AND date IS NOT NULL GROUP BY city_key, date HAVING count(*) > 1"""

CHECK_RELATIONSHIPS_SQL = _CORE + """
SELECT session_id, station_id FROM fct
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM dim_station WHERE station_id IS NOT NULL)"""

CHECK_TIME_WINDOW_SQL = _CORE + """
SELECT session_id, start_time FROM sessions
WHERE start_time < TIMESTAMP '2024-01-01 00:00:00' OR start_time >= TIMESTAMP '2026-01-01 00:00:00'"""

CHECK_VALID_VALUES_SQL = _CORE + """
SELECT session_id, 'negative_cost' AS rule FROM sessions WHERE cost_eur < 0
UNION ALL
SELECT session_id, 'energy_not_positive' FROM sessions WHERE energy_kwh IS NULL OR energy_kwh <= 0"""

SOURCE_FALLBACK_UNION_SQL = _with(_STATIONS) + """
SELECT station_id, station_name, city_key, operator, latitude, longitude, num_connectors, connector_type,
       power_kw, data_source FROM station_union"""

DATA_QUALITY_REPORT_SQL = _with(_STATIONS, _SESSIONS) + """
SELECT 'stations_raw' AS metric, (SELECT count(*) FROM station_union) AS value
UNION ALL SELECT 'stations_duplicates_removed', (SELECT count(*) FROM station_union) - (SELECT count(*) FROM stations)
UNION ALL SELECT 'stations_clean', (SELECT count(*) FROM stations)
UNION ALL SELECT 'sessions_raw', (SELECT count(*) FROM charge_sessions)
UNION ALL SELECT 'sessions_duplicates_removed', (SELECT count(*) FROM charge_sessions) - (SELECT count(*) FROM first_copy)
UNION ALL SELECT 'sessions_unparseable_dropped', (SELECT count(*) FROM parsed WHERE ts IS NULL)
UNION ALL SELECT 'sessions_sign_fixed', (SELECT count(*) FROM parsed WHERE ts IS NOT NULL AND cost_eur < 0)
UNION ALL SELECT 'sessions_energy_missing', (SELECT count(*) FROM parsed WHERE ts IS NOT NULL AND energy_kwh IS NULL)
UNION ALL SELECT 'sessions_nonpositive_duration_dropped',
                 (SELECT count(*) FROM parsed WHERE ts IS NOT NULL AND duration_min <= 0)
UNION ALL SELECT 'sessions_clean', (SELECT count(*) FROM sessions)
UNION ALL SELECT 'cities_covered', (SELECT count(DISTINCT city_key) FROM stations)"""


HOURLY_GRID_LOAD_SQL = _CORE + """
SELECT city_key, hour_start, count(*) AS sessions,
       sum(energy * (epoch_us(least(ends, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(starts, hour_start)))
           / (epoch_us(ends) - epoch_us(starts))) AS energy_kwh
FROM (SELECT *, unnest(generate_series(date_trunc('hour', starts), ends - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start
      FROM (SELECT d.city_key, s.start_time AS starts, CAST(s.energy_kwh AS DOUBLE) AS energy,
                   s.start_time + to_microseconds(CAST(s.duration_min * 60000000 AS BIGINT)) AS ends
            FROM sessions s LEFT JOIN dim_station d USING (station_id) WHERE s.energy_kwh IS NOT NULL))
GROUP BY ALL"""

ORACLE_SQL: dict[str, str] = {
    "dedup_keep_first": DEDUP_KEEP_FIRST_SQL,
    "normalize_category": NORMALIZE_CATEGORY_SQL,
    "parse_mixed_timestamp": PARSE_MIXED_TIMESTAMP_SQL,
    "flatten_station_payloads": FLATTEN_STATION_PAYLOADS_SQL,
    "unnest_weather_payloads": UNNEST_WEATHER_PAYLOADS_SQL,
    "impute_energy": IMPUTE_ENERGY_SQL,
    "dim_station": DIM_STATION_SQL,
    "fct_charging_sessions": FCT_CHARGING_SESSIONS_SQL,
    "station_utilization": STATION_UTILIZATION_SQL,
    "city_daily_demand": CITY_DAILY_DEMAND_SQL,
    "regional_demand_monthly": REGIONAL_DEMAND_MONTHLY_SQL,
    "ev_market_growth": EV_MARKET_GROWTH_SQL,
    "headline_metrics": HEADLINE_METRICS_SQL,
    "busiest_hours": BUSIEST_HOURS_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "registration_measures": REGISTRATION_MEASURES_SQL,
    "fast_charger_sessions": FAST_CHARGER_SESSIONS_SQL,
    "session_measures": SESSION_MEASURES_SQL,
    "sessions_yoy": SESSIONS_YOY_SQL,
    "utilization_measures": UTILIZATION_MEASURES_SQL,
    "context_measures": CONTEXT_MEASURES_SQL,
    "cold_day_sessions": COLD_DAY_SESSIONS_SQL,
    "city_utilization_ranking": CITY_UTILIZATION_RANKING_SQL,
    "station_summary": STATION_SUMMARY_SQL,
    "underutilized_leaderboard": UNDERUTILIZED_LEADERBOARD_SQL,
    "station_map_layer": STATION_MAP_LAYER_SQL,
    "demand_weights": DEMAND_WEIGHTS_SQL,
    "station_centre_distance": STATION_CENTRE_DISTANCE_SQL,
    "nearest_station": NEAREST_STATION_SQL,
    "top_cities": TOP_CITIES_SQL,
    "rolling_mean_demand": ROLLING_MEAN_DEMAND_SQL,
    "median_congestion": MEDIAN_CONGESTION_SQL,
    "driver_features": DRIVER_FEATURES_SQL,
    "driver_correlation": DRIVER_CORRELATION_SQL,
    "regularize_daily": REGULARIZE_DAILY_SQL,
    "seasonal_naive": SEASONAL_NAIVE_SQL,
    "weekday_mean_forecast": WEEKDAY_MEAN_FORECAST_SQL,
    "flat_mean_forecast": FLAT_MEAN_FORECAST_SQL,
    "rolling_origin_splits": ROLLING_ORIGIN_SPLITS_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_relationships": CHECK_RELATIONSHIPS_SQL,
    "check_time_window": CHECK_TIME_WINDOW_SQL,
    "check_valid_values": CHECK_VALID_VALUES_SQL,
    "source_fallback_union": SOURCE_FALLBACK_UNION_SQL,
    "data_quality_report": DATA_QUALITY_REPORT_SQL,
    "hourly_grid_load": HOURLY_GRID_LOAD_SQL,
}

# Statements for jobs whose output is a clean table rather than a registered query name.
TABLE_SQL: dict[str, str] = {
    "station_master": STATION_MASTER_SQL,
    "weather_master": WEATHER_MASTER_SQL,
    "clean_sessions": CLEAN_SESSIONS_SQL,
}
