"""Network figures on small made-up sessions, with values worked out by hand."""
import datetime as dt
from decimal import Decimal as D

from voltlake.operators import cleaning, network
from voltlake.sources import schemas

DAY = dt.date(2024, 1, 1)


def at(hour, minute=0, day=1):
    return dt.datetime(2024, 1, day, hour, minute)


def test_occupancy_counts_overlaps_across_midnight(spark):
    rows = [("s", at(22), D("180.0")), ("s", at(23), D("60.0")), ("s", at(0, 0, 2), D("30.0")), ("s", at(0, 30, 2), D("10.0")),
            ("lonely", at(5), D("7.5")), (None, at(5), D("7.5"))]
    sessions = spark.createDataFrame(rows, "station_id string, start_time timestamp_ntz, duration_min decimal(8,1)")
    dim = spark.createDataFrame([("s", "c", 2), ("idle", "c", 1)], "station_id string, city_key string, num_connectors int")
    got = {r.station_id: tuple(r)[1:] for r in network.station_occupancy(sessions, dim).collect()}
    # two at once from 23:00 to 00:30 and from 00:30 to 00:40
    assert got == {"s": ("c", 2, 2, at(23), 100.0), "lonely": (None, None, 1, at(5), None)}


def test_margin_covers_priced_sessions(spark):
    rows = [("s", DAY, D("10.00"), D("5.00")), ("s", DAY, D("2.00"), None), ("x", DAY, D("1.00"), D("1.00"))]
    sessions = spark.createDataFrame(rows, "station_id string, session_date date, energy_kwh decimal(8,2), cost_eur decimal(8,2)")
    dim = spark.createDataFrame([("s", "XX", "fast")], "station_id string, country_code string, charger_class string")
    prices = spark.createDataFrame([("XX", DAY, D("-100.00")), ("XX", DAY, D("200.00"))], schemas.POWER_PRICES)
    got = {r.country_code: tuple(r)[3:] for r in network.charging_margin_monthly(sessions, dim, prices).collect()}
    assert got["XX"] == (4, 2, D("20.00"), D("10.00"), D("1.000000"), D("9.000000"), 0.45)
    assert got[None] == (1, 0, None, None, None, None, None)


def test_traffic_is_filled_forward_then_backward(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 5)]
    rows = [("a", days[1], D("5.0")), ("a", days[1], D("7.0")), ("a", days[2], None), ("b", days[0], None), ("b", days[3], D("1.0")),
            ("c", days[0], None)]
    found = cleaning.clean_traffic(spark.createDataFrame(rows, schemas.ROAD_TRAFFIC)).orderBy("city_key", "date").collect()
    assert [(r.congestion_index, r.is_filled) for r in found] == [
        (D("7.0"), True), (D("7.0"), False), (D("7.0"), True), (D("7.0"), True),
        (D("1.0"), True), (D("1.0"), True), (D("1.0"), True), (D("1.0"), False), *[(None, True)] * 4]


def test_coverage_and_expansion_order(spark):
    growth = spark.createDataFrame([("XX", DAY, 100), ("YY", DAY, 0)], "country_code string, month date, cumulative_registrations long")
    dim = spark.createDataFrame([("s", "XX", 4), ("t", "XX", None)], "station_id string, country_code string, num_connectors int")
    days = spark.createDataFrame([("XX", "a", DAY, 30), ("XX", "a", dt.date(2025, 1, 1), 60), ("XX", "b", dt.date(2025, 1, 1), 5)],
                                 "country_code string, city_key string, session_date date, distinct_sessions long")
    got = {r.country_code: tuple(r)[2:] for r in network.ev_charging_coverage(growth, dim, days).collect()}
    assert got == {"XX": (100, 4, 30, 25.0, 0.3), "YY": (0, 0, 0, None, None)}
    keys = spark.createDataFrame([("a", "A"), ("b", "B"), ("c", "C")], "city_key string, city_name string")
    sites = spark.createDataFrame([("b", True), ("c", False)], "city_key string, expansion_candidate boolean")
    report = network.station_expansion_report(keys, keys, days, sites).orderBy("priority").collect()
    assert [(r.city_key, r.candidate_sites, r.sessions_2025, r.sessions_growth) for r in report] == [
        ("b", 1, 5, None), ("a", 0, 60, 1.0), ("c", 0, 0, None)]


def test_energy_is_spread_over_hours_and_midnight(spark):
    rows = [("s", at(23, 45), D("30.0"), D("8.00")), ("s", at(22), D("60.0"), D("5.00")), ("s", at(22, 30), D("10.0"), None),
            ("gone", at(5, 30), D("90.0"), D("9.00")), (None, at(6, 59), D("1.0"), D("1.00"))]
    sessions = spark.createDataFrame(
        rows, "station_id string, start_time timestamp_ntz, duration_min decimal(8,1), energy_kwh decimal(8,2)")
    dim = spark.createDataFrame([("s", "c")], "station_id string, city_key string")
    got = {(r.city_key, r.hour_start): (r.sessions, round(r.energy_kwh, 9)) for r in network.hourly_grid_load(sessions, dim).collect()}
    assert got == {("c", at(22)): (1, 5.0), ("c", at(23)): (1, 4.0), ("c", at(0, 0, 2)): (1, 4.0),
                   (None, at(5)): (1, 3.0), (None, at(6)): (2, 7.0)}
    assert network.hourly_grid_load(sessions.limit(0), dim).count() == 0
