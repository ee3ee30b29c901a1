"""The cleaned sources and the star schema over one folder of raw feeds.

``Star`` wires the operators into one lazy plan per table.  Nothing is
computed until an action runs, so each job only executes the part of the plan
its output needs, and Catalyst prunes columns and pushes filters all the way
down to the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning, warehouse
from ..session import path_exists
from ..sources.tables import RawFeeds

SESSION_COLUMNS = ["session_id", "station_id", "city_key", "start_time", "duration_min", "energy_kwh", "cost_eur",
                   "connector_type", "payment_method", "session_date", "session_hour"]


class Star:
    """Clean tables, dimensions, facts and marts derived from raw feeds under ``root``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", clean_root: str | None = None,
                 warehouse_root: str | None = None, rebuild=()):
        """``clean_root`` / ``warehouse_root`` name folders of already written clean
        sources / warehouse tables; tables found there are read instead of rebuilt,
        except those named in ``rebuild``."""
        self.spark = spark
        self.root = root
        self.raw = RawFeeds(spark, root, fmt)
        self.clean_root = clean_root
        self.warehouse_root = warehouse_root
        self.rebuild = set(rebuild)

    def _written(self, folder: str | None, name: str) -> DataFrame | None:
        if folder is None or name in self.rebuild:
            return None
        path = f"{folder.rstrip('/')}/{name}"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path)

    # ---------------------------------------------------------------- clean sources
    @cached_property
    def station_union(self) -> DataFrame:
        return cleaning.station_union(self.raw.poi_pages, self.raw.charge_points, self.raw.ev_cities)

    @cached_property
    def stations(self) -> DataFrame:
        written = self._written(self.clean_root, "stations")
        return written if written is not None else cleaning.clean_stations(self.station_union)

    @cached_property
    def weather(self) -> DataFrame:
        written = self._written(self.clean_root, "weather")
        if written is not None:
            return written
        return cleaning.clean_weather(self.raw.weather_feeds, self.raw.weather_daily)

    @cached_property
    def sessions(self) -> DataFrame:
        written = self._written(self.clean_root, "sessions")
        if written is not None:
            return written.select(*SESSION_COLUMNS)
        return cleaning.clean_sessions(self.raw.charge_sessions, self.stations)

    @cached_property
    def quality_report(self) -> DataFrame:
        return cleaning.data_quality_report(self.station_union, self.stations, self.raw.charge_sessions)

    # ---------------------------------------------------------------- star schema
    @cached_property
    def dim_city(self) -> DataFrame:
        return warehouse.dim_city(self.raw.ev_cities)

    @cached_property
    def dim_date(self) -> DataFrame:
        return warehouse.dim_date(self.spark)

    @cached_property
    def dim_station(self) -> DataFrame:
        written = self._written(self.warehouse_root, "dim_station")
        if written is not None:
            return written
        return warehouse.dim_station(self.stations, self.raw.ev_cities)

    @cached_property
    def fct_charging_sessions(self) -> DataFrame:
        written = self._written(self.warehouse_root, "fct_charging_sessions")
        if written is not None:
            return written
        return warehouse.fct_charging_sessions(self.sessions, self.dim_station, self.raw.power_prices,
                                               hot_from=self.raw.charge_sessions.select("station_id"))

    @property
    def fct_energy_prices(self) -> DataFrame:
        return self.raw.power_prices

    @property
    def fct_weather_daily(self) -> DataFrame:
        return self.weather

    @property
    def fct_traffic_daily(self) -> DataFrame:
        return self.raw.road_traffic

    @property
    def fct_ev_registrations(self) -> DataFrame:
        return self.raw.ev_registrations

    # ---------------------------------------------------------------- marts
    @cached_property
    def station_days(self) -> DataFrame:
        return warehouse.station_days(self.sessions, self.dim_station, self.raw.power_prices)

    @cached_property
    def station_utilization(self) -> DataFrame:
        written = self._written(self.warehouse_root, "station_utilization")
        if written is not None:
            return written
        return warehouse.station_utilization(self.station_days)

    @cached_property
    def regional_demand_monthly(self) -> DataFrame:
        written = self._written(self.warehouse_root, "regional_demand_monthly")
        if written is not None:
            return written
        return warehouse.regional_demand_monthly(self.station_days)

    @cached_property
    def ev_market_growth(self) -> DataFrame:
        written = self._written(self.warehouse_root, "ev_market_growth")
        if written is not None:
            return written
        return warehouse.ev_market_growth(self.raw.ev_registrations)

    @cached_property
    def city_daily_demand(self) -> DataFrame:
        written = self._written(self.warehouse_root, "city_daily_demand")
        if written is not None:
            return written
        return warehouse.city_daily_demand(self.station_days, self.raw.ev_cities, self.dim_date,
                                           self.weather, self.raw.road_traffic, self.raw.power_prices)

    WAREHOUSE_TABLES = ["dim_city", "dim_date", "dim_station", "fct_charging_sessions", "fct_energy_prices",
                        "fct_weather_daily", "fct_traffic_daily", "fct_ev_registrations",
                        "station_utilization", "regional_demand_monthly", "ev_market_growth",
                        "city_daily_demand"]
    #: The marts that sum up ``station_days``.
    FROM_STATION_DAYS = ["station_utilization", "regional_demand_monthly", "city_daily_demand"]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
