"""Studies of the network against plain loops over the same clean tables, and on planted effects."""
import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal
from itertools import combinations, pairwise
from statistics import median, stdev

import numpy as np
import pytest

from voltlake.operators import activity, cleaning, matching, reliability
from voltlake.operators.hubs import choose_sites
from voltlake.plans import jobs
from voltlake.plans.star import Star

START, END = dt.date(2024, 1, 1), dt.date(2025, 12, 31)


@pytest.fixture(scope="module")
def tables(spark, odd):
    star = Star(spark, odd)
    stations = {r.station_id: r for r in star.dim_station.collect()}
    prices = {}
    for r in star.raw.power_prices.where("price_eur_per_mwh is not null").collect():
        key = r.country_code, r.date
        prices[key] = max(prices.get(key, r.price_eur_per_mwh), r.price_eur_per_mwh)
    return star.sessions.collect(), stations, prices, star


def km(a, b):
    (p1, l1), (p2, l2) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_silent_spells(spark, odd, tables):
    sessions, stations, _, _ = tables
    days = defaultdict(list)
    for s in sessions:
        if s.station_id is not None and START <= s.session_date <= END:
            days[s.station_id].append(s.session_date)
    got = {r.station_id: r for r in jobs.connector_reliability(spark, odd).collect()}
    assert set(got) == set(days)
    for station, dates in days.items():
        busy = sorted(set(dates))
        gaps = [((b - a).days - 1, a + dt.timedelta(1)) for a, b in pairwise([*busy, END + dt.timedelta(1)])]
        silent = max(n for n, _ in gaps)
        rate = len(dates) / ((END - busy[0]).days + 1)
        r = got[station]
        assert (r.sessions, r.silent_days, r.city_key) == (len(dates), silent, getattr(stations.get(station), "city_key", None))
        assert r.silent_from == (min(d for n, d in gaps if n == silent) if silent else None)
        assert r.expected_spells == pytest.approx(len(busy) * math.exp(-rate * silent))
        assert r.suspect == (r.expected_spells < 0.01)


def test_a_station_that_fell_silent_is_suspect_and_a_quiet_one_is_not(spark):
    busy = [("broken", START + dt.timedelta(i)) for i in range(600)]
    quiet = [("quiet", START + dt.timedelta(i)) for i in (0, 200, 420)]
    sessions = spark.createDataFrame(busy + quiet, "station_id string, session_date date")
    dim = spark.createDataFrame([("broken", "c")], "station_id string, city_key string")
    got = {r.station_id: (r.suspect, r.silent_from) for r in reliability.connector_reliability(sessions, dim).collect()}
    assert got == {"broken": (True, START + dt.timedelta(600)), "quiet": (False, START + dt.timedelta(421))}


def test_prices_are_those_last_known(spark, odd, tables):
    sessions, stations, prices, _ = tables
    known = defaultdict(list)
    for (country, date), price in sorted(prices.items()):
        known[country].append((date, price))
    wanted = {}
    for s in sessions:
        country = getattr(stations.get(s.station_id), "country_code", None)
        before = [p for p in known[country] if p[0] <= s.session_date]
        date, price = before[-1] if before else (None, None)
        wanted[s.session_id] = (country, s.session_date, date, price, (s.session_date - date).days if date else None)
    got = jobs.price_as_of(spark, odd).collect()
    assert len(got) == len(sessions) and {r[0]: tuple(r)[1:] for r in got} == wanted


def test_price_response(spark, odd, tables):
    sessions, stations, prices, star = tables
    demand, groups = defaultdict(int), defaultdict(list)
    for s in sessions:
        demand[getattr(stations.get(s.station_id), "city_key", None), s.session_date] += 1
    for city in star.raw.ev_cities.collect():
        for (country, date), price in prices.items():
            if country == city.country_code and START <= date <= END:
                groups[city.city_key, date.isoweekday(), date.year, date.month].append((price, demand[city.city_key, date]))
    found = defaultdict(list)
    for (city, day, *_), members in groups.items():
        middle = median(p for p, _ in members)
        low, high = [n for p, n in members if p < middle], [n for p, n in members if p > middle]
        if low and high:
            for d in (day, 0):
                found[city, d].append((sum(low) / len(low), sum(high) / len(high)))
    got = {(r.city_key, r.day_of_week): r for r in jobs.price_response(spark, odd).collect()}
    assert set(got) == set(found)
    for key, pairs in found.items():
        low, high = (sum(p[i] for p in pairs) / len(pairs) for i in (0, 1))
        error = stdev([h - l for l, h in pairs]) / math.sqrt(len(pairs)) if len(pairs) > 1 else None
        assert tuple(got[key])[2:] == pytest.approx((len(pairs), low, high, high - low, (high - low) / low if low else None, error))


def test_matches_are_mutually_nearest(spark):
    """Made-up stations around one place; a thousandth of a degree of latitude is 111 m."""
    registry = [("r1", "c", "Volt", 50.0, 10.0), ("r2", "c", " VOLT ", 50.0003, 10.0), ("r3", "c", None, 50.0, 10.01),
                ("r4", "other", "Volt", 50.0, 10.0), ("r5", "c", "Volt", 51.0, 10.0), ("r6", "c", "Volt", 51.0, 10.0)]
    frame = spark.createDataFrame([(i, "n", c, o, str(a), str(b)) for i, c, o, a, b in registry],
                                  "station_id string, station_name string, city_key string, operator string, latitude string, longitude string")
    entry = '{{"ID": {}, "AddressInfo": {}, "OperatorInfo": {{"Title": "{}"}}}}'
    place = '{{"Latitude": {}, "Longitude": {}}}'
    body = ",".join([entry.format(1, place.format(50.0002, 10.0), "volt"), entry.format(2, place.format(50.0, 10.0101), "Amp"),
                     entry.format(3, "{}", "Volt"), entry.format(4, place.format(51.0001, 10.0), "Unknown Operator"),
                     entry.format(5, place.format(50.0, 10.0), "Amp")])
    pages = spark.createDataFrame([("c", 0, dt.datetime(2024, 1, 1), f"[{body}]")],
                                  "city_key string, page int, fetched_at timestamp, body string")
    cities = spark.createDataFrame([("c", 50.0, 10.0)], "city_key string, latitude double, longitude double")
    got = matching.station_matching(frame, pages, cities).collect()
    pairs = {(r.registry_id, r.directory_id) for r in got}
    assert pairs == {("r2", "OCM-1"), ("r3", "OCM-2"), ("r5", "OCM-4"), ("r1", None), ("r4", None), ("r6", None),
                     (None, "OCM-3"), (None, "OCM-5")}
    assert {r.registry_id: round(r.distance_m, 1) for r in got if r.distance_m} == {"r2": 11.1, "r3": 7.1, "r5": 11.1}


def test_matching_copies_no_list_to_every_machine(spark, tables):
    star = tables[3]
    found = matching.station_matching(star.raw.charge_points, star.raw.poi_pages, star.raw.ev_cities)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_matching_equals_all_pairs(spark, odd, tables):
    star = tables[3]
    no_centre = star.raw.ev_cities.selectExpr("city_key", "cast(null as decimal(9,5)) latitude",
                                            "cast(null as decimal(9,5)) longitude")
    pages = cleaning.flatten_station_payloads(star.raw.poi_pages, no_centre, keep_fetch_order=True)
    directory = {r.station_id: r for r in cleaning.clean_stations(pages).collect()}
    # made-up neighbours of directory stations, as the two lists hardly meet in this small copy
    near = [(f"near-{i}-{k}", "n", r.city_key, r.operator.upper(), r.latitude + Decimal(k) / 10_000, r.longitude)
            for i, r in directory.items() if r.latitude is not None for k in (2, 5, 12)]
    columns = ["station_id", "station_name", "city_key", "operator", "latitude", "longitude"]
    both = star.raw.charge_points.select(*columns).union(spark.createDataFrame(near, star.raw.charge_points.select(*columns).schema))
    registry = {r.station_id: r for r in both.collect()}

    def operator(r):
        name = (r.operator or "").strip().lower()
        return None if name in ("", "unknown operator") else name

    near_to = defaultdict(list)
    for a in registry.values():
        for b in directory.values():
            if a.city_key == b.city_key and b.latitude is not None and b.longitude is not None:
                metres = 1000 * km((a.latitude, a.longitude), (b.latitude, b.longitude))
                if metres <= 100 and (None in (operator(a), operator(b)) or operator(a) == operator(b)):
                    near_to[a.station_id].append((round(metres, 6), b.station_id))
                    near_to[b.station_id].append((round(metres, 6), a.station_id))
    best = {i: min(found)[1] for i, found in near_to.items()}
    pairs = {(a, best[a]) for a in registry if a in best and best[best[a]] == a}
    matched = {i for pair in pairs for i in pair}
    got = [(r.registry_id, r.directory_id) for r in matching.station_matching(both, star.raw.poi_pages, star.raw.ev_cities).collect()]
    assert len(pairs) > 50 and len(got) == len(set(got))
    assert set(got) == pairs | {(i, None) for i in registry if i not in matched} | {(None, i) for i in directory if i not in matched}


def test_hub_sites_equal_plain_greedy_choice(spark, odd):
    summary = defaultdict(list)
    for r in jobs.station_summary(spark, odd).where("total_sessions > 0").collect():
        summary[r.city_key].append(((float(r.latitude), float(r.longitude)), r.total_sessions))
    got = defaultdict(list)
    for r in jobs.coverage_sites(spark, odd).orderBy("city_key", "pick").collect():
        got[r.city_key].append((round(float(r.latitude) * 100), round(float(r.longitude) * 100), r.new_sessions))
    assert set(got) == set(summary)
    for city, stations in summary.items():
        covers = defaultdict(set)
        for i, ((lat, lon), _) in enumerate(stations):
            for y in range(math.floor(lat * 100) - 4, math.ceil(lat * 100) + 5):
                for x in range(math.floor(lon * 100) - 9, math.ceil(lon * 100) + 10):
                    if km((lat, lon), (y / 100, x / 100)) <= 3:
                        covers[y, x].add(i)
        left, wanted = set(range(len(stations))), []
        while left:
            gain, site = min((-sum(stations[i][1] for i in c & left), s) for s, c in covers.items())
            wanted.append((*site, -gain))
            left -= covers[site]
        assert got[city] == wanted


def test_ties_between_sites_go_south_then_west():
    import pandas as pd

    sites = [{"lat": 2, "lon": 1}, {"lat": 1, "lon": 9}, {"lat": 1, "lon": 3}]
    assert choose_sites(pd.DataFrame({"sites": [sites], "sessions": [5]})) == [(1, 3, 5)]


def test_active_stations_from_sketches(spark, odd, tables):
    sessions, stations, _, _ = tables
    exact = defaultdict(set)
    for s in sessions:
        if s.station_id in stations:
            d = s.session_date
            for period, start in (("month", d.replace(day=1)), ("year", d.replace(month=1, day=1)),
                                  ("quarter", d.replace(month=(d.month - 1) // 3 * 3 + 1, day=1))):
                exact[stations[s.station_id].city_key, period, start].add(s.station_id)
    got = {tuple(r)[:3]: r.active_stations for r in jobs.mergeable_station_counts(spark, odd).collect()}
    assert set(got) == set(exact) and all(abs(got[k] - len(v)) <= 1 for k, v in exact.items())


def test_sketches_of_many_stations_stay_close(spark):
    days = spark.range(60_000).selectExpr("concat('s', id % 20000) as station_id", "date_add('2024-01-01', int(id % 31)) as session_date")
    dim = spark.range(20_000).selectExpr("concat('s', id) as station_id", "concat('c', id % 4) as city_key")
    found = activity.active_stations(activity.daily_station_sketches(days, dim)).collect()
    assert len(found) == 12 and all(abs(r.active_stations / 5000 - 1) < 0.05 for r in found)


def test_segments_equal_an_exhaustive_search():
    draw = np.random.default_rng(3)
    for shift in (0, 1, 4):
        values = draw.normal(size=9) + shift * (np.arange(9) > 4)
        price = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(9)

        def cost(cuts):
            return sum(((part - part.mean()) ** 2).sum() for part in np.split(values, cuts)) + price * len(cuts)

        best = min((cuts for n in range(9) for cuts in combinations(range(1, 9), n)), key=cost)
        assert [a for a, _ in activity.segments(values)][1:] == list(best)
    assert activity.segments(np.ones(50)) == [(0, 49)] and activity.segments(np.ones(1)) == [(0, 0)]


def test_a_planted_shift_is_found(spark):
    """Made-up demand: one city takes sessions from the other from day 300 on."""
    rows = [(city, START + dt.timedelta(i), 50 + (10 if (i >= 300) == (city == "a") else 0) + i * 7 % 5)
            for city in "ab" for i in range(700)]
    got = activity.demand_breaks(spark.createDataFrame(rows, "city_key string, session_date date, distinct_sessions long")).collect()
    assert {(r.city_key, r.segment, (r.from_date - START).days, (r.to_date - START).days) for r in got} == {
        (c, *s) for c in "ab" for s in ((1, 0, 299), (2, 300, 699))}


def test_expansion_report_sums_up_sessions_once(spark, sf0001, capsys):
    jobs.station_expansion_report(spark, sf0001).explain()
    assert "charge_sessions" not in capsys.readouterr().out  # growth is read from the stored station-days
