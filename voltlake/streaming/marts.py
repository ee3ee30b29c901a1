"""Daily upkeep of the marts from landed session days.

Each run takes the days that landed since the last one.  It finds the days on which sessions
were added, moved or replaced, rebuilds the station-day sums of those days alone, and from
these sums the months of both demand marts that contain them.  The station-day mart is a
view of the sums.

The session table is written last.  A run that was stopped finds its changes again, because
they are what the session table still lacks, and repeats the same writes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import parse_mixed_timestamp
from ..operators import warehouse
from ..operators.cleaning import clean_sessions
from ..plans.star import Star
from ..session import cut_lineage, kept_tables, path_exists
from .ingest import changed_days, follow, read_days, write_days


class MartRefresh:
    """Marts under ``out`` that follow the session days landing under ``landing_root``.

    ``star`` provides all other tables; they are read whole in each run.
    """

    def __init__(self, star: Star, landing_root: str, out: str):
        self.star, self.spark, self.landing_root, self.out = star, star.spark, landing_root, out.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Brings all marts up to date with what has landed, then stops."""
        self.stations = cut_lineage(self.star.stations)
        self.dim_station = cut_lineage(self.star.dim_station)
        if not path_exists(self.spark, self.path("city_daily_demand")):  # the panel also has days without sessions
            none = warehouse.station_days(self.star.sessions.limit(0), self.dim_station, self.star.raw.power_prices)
            panel = cut_lineage(self._panel(none))
            self._write_months(panel, "city_daily_demand", [r[0] for r in panel.select("month").distinct().collect()])
        started = F.to_date(parse_mixed_timestamp("start_time"))
        follow(self.spark, self.landing_root, started, self._apply, self.path("progress"), max_files_per_trigger)

    def _panel(self, station_days: DataFrame) -> DataFrame:
        s = self.star
        return warehouse.city_daily_demand(station_days, s.raw.ev_cities, s.dim_date, s.weather, s.raw.road_traffic,
                                           s.raw.power_prices).withColumn("month", F.trunc("date", "month"))

    def _write_months(self, rows: DataFrame, name: str, months: list[dt.date]) -> None:
        write_days(rows.where(F.col("month").isin(months)), self.path(name), "month", months)

    def _apply(self, delivered: DataFrame) -> None:
        with kept_tables(self.spark) as keep:
            self._update(delivered, keep)

    def _update(self, delivered: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> None:
        clean = keep(clean_sessions(delivered.drop("days"), self.stations))
        days, sessions = changed_days(delivered, clean, self.path("sessions"), "session_date")
        if not days:
            return
        sessions = keep(sessions)
        sums = keep(warehouse.station_days(sessions, self.dim_station, self.star.raw.power_prices))
        write_days(sums, self.path("station_days"), "session_date", days)

        months = sorted({d.replace(day=1) for d in days})
        whole = read_days(self.spark, self.path("station_days"), "sessions").where(
            F.trunc("session_date", "month").isin(months))
        self._write_months(warehouse.regional_demand_monthly(whole), "regional_demand_monthly", months)
        self._write_months(self._panel(whole), "city_daily_demand", months)
        write_days(sessions, self.path("sessions"), "session_date", days)

    # ------------------------------------------------------------ reading
    def station_utilization(self) -> DataFrame:
        return warehouse.station_utilization(read_days(self.spark, self.path("station_days"), "sessions"))

    def regional_demand_monthly(self) -> DataFrame:
        return read_days(self.spark, self.path("regional_demand_monthly"), "sessions_count").select(
            "country_code", "city_key", "month", "sessions_count", "total_energy_kwh", "total_revenue_eur",
            "avg_energy_kwh_per_session", "avg_duration_min", "active_stations")

    def city_daily_demand(self) -> DataFrame:
        return read_days(self.spark, self.path("city_daily_demand"), "city_key").drop("month")
