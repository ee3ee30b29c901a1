"""Clustering and expansion sites, against plain computations on small made-up networks."""
import math
from decimal import Decimal

import numpy as np
import pytest

from pyspark.sql import functions as F

from voltlake.functions import kmeans
from voltlake.functions.kmeans import _nearest, nearest_on_earth, weighted_kmeans
from voltlake.operators import geo


def _km(a, b):
    la, lo, lb, lp = map(math.radians, (*a, *b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def test_nearest_centre_equals_full_comparison():
    draw = np.random.default_rng(2)
    points = draw.normal(size=(500, 2))
    points = points[np.argsort(points[:, 0])]
    centres = draw.normal(size=(90, 2))
    full = ((points[:, None] - centres) ** 2).sum(axis=2)
    for chunk in (7, 64, 5000):
        labels, squared = _nearest(points, centres, np.sqrt(full.min(axis=1)) + 0.1, chunk)
        assert labels.tolist() == full.argmin(axis=1).tolist() and np.allclose(squared, full.min(axis=1))


def test_nearest_centres_of_several_runs_at_once():
    draw = np.random.default_rng(9)
    points, runs = draw.normal(size=(300, 2)), draw.normal(size=(4, 60, 2))
    alone = [_nearest(points, centres) for centres in runs]
    reach = np.sqrt([squared for _, squared in alone]) + 0.05
    labels, squared = _nearest(points, runs, reach, 20)
    assert np.array_equal(labels, [a for a, _ in alone]) and np.array_equal(squared, [b for _, b in alone])


def test_tiles_hold_neighbours():
    points = np.random.default_rng(3).random((2000, 2))
    tiles = kmeans._tiles(points, 50)
    assert sorted(np.concatenate(tiles)) == list(range(2000))
    assert max(np.ptp(points[t], axis=0).max() for t in tiles) < 0.35


def test_clusters_are_stable_and_found():
    draw = np.random.default_rng(4)
    middles = np.array([[0, 0], [10, 0], [0, 10], [10, 10]])
    points = np.concatenate([m + draw.normal(scale=0.3, size=(60, 2)) for m in middles])
    weights = draw.integers(1, 9, len(points)).astype(float)
    centres, labels, inertia = weighted_kmeans(points, weights, 4, seed=1)
    for c in range(4):
        mine = labels == c
        assert np.allclose(centres[c], np.average(points[mine], axis=0, weights=weights[mine]), atol=1e-2)
        assert len({i // 60 for i in np.flatnonzero(mine)}) == 1
    again = weighted_kmeans(points, weights, 4, seed=1)
    assert again[2] == inertia and (again[0] == centres).all()
    assert len(weighted_kmeans(np.ones((5, 2)), np.ones(5), 3, seed=0)[0]) == 1


def test_starts_computed_together_or_alone_agree(monkeypatch):
    draw = np.random.default_rng(5)
    cities = [(np.round(draw.normal(size=(n, 2)), 1), draw.integers(1, 9, n)) for n in (1, 3, 40, 90)]
    together = [weighted_kmeans(p, w, max(2, len(p) // 4), seed=2) for p, w in cities]
    monkeypatch.setattr(kmeans, "TOGETHER", 0)
    for (p, w), found in zip(cities, together):
        alone = weighted_kmeans(p, w, max(2, len(p) // 4), seed=2)
        assert all(np.array_equal(a, b) for a, b in zip(found, alone))


def test_fits_of_one_city_computed_together():
    draw = np.random.default_rng(7)
    points, weights = draw.normal(size=(1500, 2)), draw.integers(1, 9, (4, 1500))
    alone = [weighted_kmeans(points, w, 370, seed) for seed, w in enumerate(weights)]
    together = kmeans.weighted_kmeans_fits(points, weights, 370, range(4))
    assert all(np.array_equal(a, b) for one, other in zip(alone, together) for a, b in zip(one, other))
    for centres, labels, _ in together:  # points that no pass looked at again still have their nearest centre
        assert np.array_equal(labels, ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1))


def test_nearest_on_earth_equals_full_comparison():
    draw = np.random.default_rng(6)
    a, b = draw.uniform(40, 60, (50, 2)), draw.uniform(40, 60, (300, 2))
    found, index = nearest_on_earth(a[:, 0], a[:, 1], b[:, 0], b[:, 1])
    for i, point in enumerate(a):
        apart = [_km(point, other) for other in b]
        assert math.isclose(found[i], min(apart), rel_tol=1e-9) and index[i] == int(np.argmin(apart))


@pytest.fixture(scope="module")
def network(spark):
    """City c1 has two tight pairs of stations 20 km apart and one between; city c2 has one place with four stations."""
    rows = [("a", "c1", 50.0, 8.0, 9), ("b", "c1", 50.0, 8.001, 9), ("c", "c1", 50.18, 8.0, 4), ("d", "c1", 50.18, 8.001, 4),
            *[(x, "c2", 52.0, 9.0, 0) for x in "efgh"]]
    return spark.createDataFrame([(i, c, Decimal(str(a)), Decimal(str(b)), n) for i, c, a, b, n in rows],
                                 "station_id string, city_key string, latitude decimal(9,5), longitude decimal(9,5), total_sessions long")


@pytest.fixture(scope="module")
def cities(spark):
    return spark.createDataFrame([("c1", "One", Decimal("50.0"), Decimal("8.0")), ("c2", "Two", Decimal("52.0"), Decimal("9.0"))],
                                 "city_key string, city_name string, latitude decimal(9,5), longitude decimal(9,5)")


def test_centres_weights_and_candidates(network, cities):
    centres = {(r.city_key, round(r.centre_latitude, 2)): r.cluster_weight for r in geo.weighted_kmeans(network).collect()}
    assert centres == {("c1", 50.0): 4, ("c1", 50.18): 2, ("c2", 52.0): 4}
    found = geo.expansion_candidates(network, cities, threshold_km=0.02).collect()
    # each centre lies half way between two stations 71 m apart; the single place is a centre itself
    assert sorted((r.city_name, r.nearest_existing_station_km, r.expansion_candidate) for r in found) == [
        ("One", 0.04, True), ("One", 0.04, True), ("Two", 0.0, False)]
    counts = {r.scope: (r.flagged, r.centres) for r in geo.expansion_candidate_count(geo.expansion_candidates(network, cities, 0.02)).collect()}
    assert counts == {"c1": (2, 2), "c2": (0, 1), "ALL": (2, 3)}


def test_large_city_in_strips(spark):
    """Made-up stations of one city, a third of them at one place, cut into strips; a small city stays whole."""
    draw = np.random.default_rng(8)
    spots = np.round(draw.uniform(50, 50.3, (400, 2)), 5)
    rows = [(f"s{i:03}", "big", *map(float, p), int(draw.integers(0, 30))) for i, p in enumerate(spots)]
    rows += [(f"t{i:03}", "big", 50.1, 50.1, 5) for i in range(200)] + [(f"u{i}", "small", 40.0 + i / 10, 7.0, 1) for i in range(9)]
    summary = spark.createDataFrame(rows, "station_id string, city_key string, latitude double, longitude double, total_sessions long")
    cuts = geo.strip_cuts(summary, 100)
    assert [(r.city_key, len(r.cuts)) for r in cuts.collect()] == [("big", 5)]
    assert geo.strip_cuts(summary, 600) is None
    points = geo.clustering_points(summary, cuts).toPandas()
    assert points.drop_duplicates(["latitude", "longitude"]).groupby(["city_key", "strip"]).size().max() <= 110
    found = geo.city_centres(summary, most=100).toPandas()
    whole = geo.city_centres(summary).toPandas()
    assert found[found.city_key == "small"].cluster_weight.sum() == 9
    assert set(found[found.city_key == "small"].candidate_latitude) == set(whole[whole.city_key == "small"].candidate_latitude)
    big = found[found.city_key == "big"].sort_values("cluster")
    assert big.cluster.tolist() == list(range(len(big)))
    assert big.cluster_weight.sum() == points[points.city_key == "big"].weight.sum()
    stations = [(r[2], r[3]) for r in rows if r[1] == "big"]
    for c in big.itertuples():
        nearest = min(_km((c.candidate_latitude, c.candidate_longitude), s) for s in stations)
        assert math.isclose(c.nearest_existing_station_km, nearest, rel_tol=1e-6, abs_tol=1e-6)


def test_sweeps_and_permutations(network):
    assert [(r.threshold_km, r.flagged) for r in geo.threshold_sensitivity(network, (0.01, 0.05)).collect()] == [(0.01, 2), (0.05, 0)]
    seeds = geo.seed_stability(network, range(5), threshold_km=0.02).collect()
    assert [(r.seed, r.flagged, r.flagged_range, r.distinct_values) for r in seeds] == [(s, 2, 0, [2]) for s in range(5)]
    null = geo.permutation_test(network, n=12, threshold_km=0.001).first()
    assert (null.observed_flagged, null.null_mean, null.p_value, null.replicates) == (2, 2.0, 1.0, 12)


def test_replicates_and_seeds_share_a_task(spark, monkeypatch):
    """Made-up stations of one city: each task clusters several replicates or seeds, with the results of single ones."""
    draw = np.random.default_rng(9)
    rows = [(f"s{i:03}", "c", *map(float, np.round(draw.uniform(50, 50.4, 2), 5)), int(draw.integers(0, 30))) for i in range(90)]
    summary = spark.createDataFrame(rows, "station_id string, city_key string, latitude double, longitude double, total_sessions long")
    sizes, fits = [], kmeans.weighted_kmeans_fits
    monkeypatch.setattr(kmeans, "weighted_kmeans_fits", lambda p, w, k, seeds: sizes.append(len(seeds)) or fits(p, w, k, seeds))
    points = geo.clustering_points(summary).withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(4)))).toPandas()
    found = geo._cluster_group(["replicate", "city_key", "seed", "strip"], "replicate")(points)
    assert sizes == [5] and found.groupby("replicate").size().tolist() == [22] * 5
    assert all(np.array_equal(f.candidate_latitude, found[found.replicate == 0].candidate_latitude) for _, f in found.groupby("replicate"))
    flagged = {r.seed: r.flagged for r in geo.seed_stability(summary, range(7), 2.0).collect()}
    assert flagged == {s: sum(r.nearest_existing_station_km > 2.0 for r in geo.city_centres(summary, s).collect()) for s in range(7)}


def test_rank_correlation_with_ties_and_constants(spark):
    rows = [("c1", f"a{i}", d, s) for i, (d, s) in enumerate([(1.0, 5), (2.0, 5), (3.0, 7), (4.0, 1), (9.0, 8)])]
    rows += [("c2", f"b{i}", float(i), 3) for i in range(4)]
    df = spark.createDataFrame(rows, "city_key string, station_id string, distance_km double, total_sessions long")
    got = {r.scope: (r.n, r.rho) for r in geo.spearman_distance_demand(df.drop("distance_km"), df).collect()}
    ranks = np.corrcoef([1, 2, 3, 4, 5], [2.5, 2.5, 4, 1, 5])[0, 1]
    assert got["c1"][0] == 5 and math.isclose(got["c1"][1], ranks)
    assert got["c2"] == (4, None) and got["ALL"][0] == 9


def test_map_layer_of_far_sites(spark):
    """Made-up stations on the equator in two pairs 0.2 degrees wide, whose centres lie 11.12 km from either station."""
    columns = "station_id string, city_key string, latitude decimal(9,5), longitude decimal(9,5), total_sessions long"
    rows = [(f"s{x}", "c", Decimal(0), Decimal(x), 5) for x in ("10.0", "10.2", "20.0", "20.2")]
    cities = spark.createDataFrame([("c", "Farholm")], "city_key string, city_name string")
    got = sorted(map(tuple, geo.expansion_map_layer(spark.createDataFrame(rows, columns), cities).collect()))
    label = "Expansion candidate: Farholm (11.12 km from nearest station)"
    assert got == [("candidate", "c", 0.0, 10.1, 11.12, label), ("candidate", "c", 0.0, 20.1, 11.12, label),
                   ("centre", None, 0.0, pytest.approx(15.1), None, None)]
