"""The view of all measures by region and month, against pandas over the facts."""
import math
import os

import pandas as pd

from voltlake.operators import measures
from voltlake.plans import jobs


def test_regional_view_equals_pandas(spark, sf0001):
    view = jobs.regional_measures_2025(spark, sf0001).toPandas()
    assert not view.duplicated(["region", "month"]).any() and set(pd.to_datetime(view.month).dt.year) == {2025}
    got = {(None if pd.isna(r.region) else r.region, str(r.month)[:7]): r for r in view.itertuples()}

    fct = jobs.fct_charging_sessions(spark, sf0001).toPandas()
    fct["month"] = fct.session_date.astype(str).str[:7]
    cities = pd.read_parquet(os.path.join(sf0001, "ev_cities.parquet"))
    regs = pd.read_parquet(os.path.join(sf0001, "ev_registrations.parquet"))
    regs["month"] = regs.month.astype(str).str[:7]
    pairs = cities[["region", "country_code"]].drop_duplicates()
    regs = regs.merge(pairs, on="country_code").groupby(["region", "month"]).registrations.sum()
    sessions = fct.groupby([fct.region.fillna(""), "month"])
    count, energy = sessions.session_id.nunique(), sessions.energy_kwh.apply(lambda s: float(s.dropna().sum()))
    assert {r for r, _ in got if r} == set(cities.region)
    for (region, month), row in got.items():
        now = count.get((region or "", month), 0)
        assert row.total_sessions == now
        assert not now or math.isclose(row.total_energy, energy[region or "", month], rel_tol=1e-9)
        before = count.get((region or "", f"2024{month[4:]}"), 0)
        assert math.isclose(row.sessions_yoy, now / before - 1, abs_tol=1e-12) if before else pd.isna(row.sessions_yoy)
        if region:
            assert row.total_registrations == regs[region, month]
            last = str(pd.Period(month) - 1)
            assert math.isclose(row.registrations_mom, regs[region, month] / regs[region, last] - 1, abs_tol=1e-12)


def test_every_measure_can_be_sliced(spark, sf0001):
    names = sorted(measures.measure_catalog())
    dated = [n for n in names if n != "expansion_candidates"]
    whole = jobs.sliced_measures(spark, sf0001, dated, ("region",)).toPandas()
    assert list(whole.columns) == ["region", *dated] and whole.forecast_sessions.notna().any()
    sites = jobs.sliced_measures(spark, sf0001, ["expansion_candidates", "total_sessions"], ("city_key",)).collect()
    assert all(r.expansion_candidates >= 0 for r in sites)
