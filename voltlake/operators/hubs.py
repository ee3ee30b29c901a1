"""Sites for large charging hubs: those that together bring most demand within reach."""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import haversine_km
from ..session import spread_for_compute

REACH_KM = 3.0
#: Sites lie on a grid of hundredths of a degree.
GRID = 100
_DEGREE_KM = 111.1


def choose_sites(demand: pd.DataFrame) -> list[tuple[int, int, int]]:
    """Greedy choice of sites: latitude, longitude (both in grid steps) and newly covered sessions.

    ``demand`` has ``sites``, the sites that cover a place, and its ``sessions``.  What a site
    would add only falls as others are chosen, so the queue's estimates are too high at worst
    and only the first one is looked at again.
    """
    covers: dict[tuple, list[int]] = {}
    sessions = demand["sessions"].tolist()
    places = [[(s["lat"], s["lon"]) for s in sites] for sites in demand["sites"]]
    for place, sites in enumerate(places):
        for site in sites:
            covers.setdefault(site, []).append(place)
    gain = {site: sum(sessions[p] for p in covered) for site, covered in covers.items()}
    queue = [(-n, site) for site, n in gain.items()]
    heapq.heapify(queue)
    open_places, found = set(range(len(places))), []
    while open_places:
        estimate, site = heapq.heappop(queue)
        if -estimate > gain[site]:
            heapq.heappush(queue, (-gain[site], site))
            continue
        found.append((*site, gain[site]))
        for place in open_places.intersection(covers[site]):
            open_places.remove(place)
            for other in places[place]:
                gain[other] -= sessions[place]
    return found


def coverage_sites(summary: DataFrame) -> DataFrame:
    """Sites per city in the order in which each covers most sessions that no earlier one covers.

    Ties go to the smallest latitude, then longitude.  Stations that the same sites cover are
    added up first: how many such places there are depends on a city's area, not on its stations.
    """
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")

    def steps(middle, reach):
        return F.sequence(F.ceil((middle - reach) * GRID).cast("int"), F.floor((middle + reach) * GRID).cast("int"))

    reach = REACH_KM / _DEGREE_KM * 1.01
    wide = F.least(F.lit(reach) / F.cos(F.radians(F.abs(lat) + reach)), F.lit(180.0))
    near = F.flatten(F.transform(steps(lat, reach), lambda y: F.transform(
        steps(lon, wide), lambda x: F.struct(y.alias("lat"), x.alias("lon")))))
    covering = F.filter(near, lambda s: haversine_km(lat, lon, s["lat"] / GRID, s["lon"] / GRID) <= REACH_KM)
    places = (summary.where("total_sessions > 0").select("city_key", covering.alias("sites"), "total_sessions")
              .groupBy("city_key", "sites").agg(F.sum("total_sessions").alias("sessions")))

    def choose(demand: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame(choose_sites(demand), columns=["lat", "lon", "new_sessions"])
        found["covered_share"] = found["new_sessions"].cumsum() / found["new_sessions"].sum()
        return found.assign(city_key=demand["city_key"].iloc[0], pick=range(1, len(found) + 1))

    chosen = spread_for_compute(places, "city_key").groupBy("city_key").applyInPandas(
        choose, "city_key string, pick int, lat int, lon int, new_sessions bigint, covered_share double")
    return chosen.select("city_key", "pick", *[
        (F.col(short) / F.lit(GRID)).cast("decimal(9,5)").alias(name) for short, name in (("lat", "latitude"), ("lon", "longitude"))],
        "new_sessions", "covered_share")
