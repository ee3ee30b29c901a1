"""Declared schemas of the raw feeds and of nested payloads.

Every source is read with an explicit schema: inferring types at 100 TB costs
a pass over the data and silently drifts when a file is odd.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


EV_CITIES = _schema(
    ("city_key", StringType()), ("city_name", StringType()), ("country", StringType()),
    ("country_code", StringType()), ("latitude", DecimalType(9, 5)), ("longitude", DecimalType(9, 5)),
    ("population_millions", DecimalType(6, 2)), ("region", StringType()))

CHARGE_POINTS = _schema(
    ("station_id", StringType()), ("station_name", StringType()), ("city_key", StringType()),
    ("operator", StringType()), ("latitude", DecimalType(9, 5)), ("longitude", DecimalType(9, 5)),
    ("num_connectors", IntegerType()), ("connector_type", StringType()), ("power_kw", IntegerType()),
    ("source", StringType()))

POI_PAGES = _schema(
    ("city_key", StringType()), ("page", IntegerType()), ("fetched_at", TimestampNTZType()),
    ("body", StringType()))

CHARGE_SESSIONS = _schema(
    ("session_id", StringType()), ("station_id", StringType()), ("city_key", StringType()),
    ("start_time", StringType()), ("duration_min", DecimalType(8, 1)), ("energy_kwh", DecimalType(8, 2)),
    ("cost_eur", DecimalType(8, 2)), ("connector_type", StringType()), ("payment_method", StringType()),
    ("export_seq", LongType()), ("landed_on", DateType()))

WEATHER_DAILY = _schema(
    ("date", DateType()), ("temp_avg_c", DecimalType(5, 1)), ("precipitation_mm", DecimalType(6, 1)),
    ("source", StringType()), ("city_key", StringType()))

WEATHER_FEEDS = _schema(
    ("city_key", StringType()), ("fetched_at", TimestampNTZType()), ("body", StringType()))

ROAD_TRAFFIC = _schema(
    ("city_key", StringType()), ("date", DateType()), ("congestion_index", DecimalType(6, 1)))

POWER_PRICES = _schema(
    ("country_code", StringType()), ("date", DateType()), ("price_eur_per_mwh", DecimalType(8, 2)))

EV_REGISTRATIONS = _schema(
    ("country_code", StringType()), ("month", DateType()), ("ev_type", StringType()),
    ("registrations", IntegerType()))

RAW_SCHEMAS: dict[str, StructType] = {
    "ev_cities": EV_CITIES,
    "charge_points": CHARGE_POINTS,
    "poi_pages": POI_PAGES,
    "charge_sessions": CHARGE_SESSIONS,
    "weather_daily": WEATHER_DAILY,
    "weather_feeds": WEATHER_FEEDS,
    "road_traffic": ROAD_TRAFFIC,
    "power_prices": POWER_PRICES,
    "ev_registrations": EV_REGISTRATIONS,
}

# One directory page: a JSON array of points of interest.
POI_ENTRIES = ArrayType(StructType([
    StructField("ID", LongType()),
    StructField("UUID", StringType()),
    StructField("AddressInfo", StructType([
        StructField("Title", StringType()),
        StructField("Latitude", DoubleType()),
        StructField("Longitude", DoubleType()),
    ])),
    StructField("OperatorInfo", StructType([StructField("Title", StringType())])),
    StructField("Connections", ArrayType(StructType([
        StructField("ConnectionType", StructType([StructField("Title", StringType())])),
        StructField("PowerKW", DoubleType()),
    ]))),
    StructField("UsageCost", StringType()),
]))

# One weather service response: parallel daily arrays.
WEATHER_RESPONSE = StructType([
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("daily", StructType([
        StructField("time", ArrayType(StringType())),
        StructField("temperature_2m_mean", ArrayType(DoubleType())),
        StructField("precipitation_sum", ArrayType(DoubleType())),
    ])),
])
