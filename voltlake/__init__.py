"""voltlake: analytics for electric-vehicle charging networks, built on Spark.

The package turns raw charging-network feeds (session exports, station
registries, directory pages, weather, traffic, wholesale prices and vehicle
registrations) into a checked star schema, analytic marts, business measures,
demand models, forecasts and site-selection studies.  Every step is a plain
function from DataFrames to DataFrames so that Catalyst plans each job whole.

Layout:

* ``sources``    declared schemas, table readers, JSON payload flattening,
                 landing, scans and sinks
* ``functions``  Column expressions (label normalisation, timestamp parsing,
                 great-circle distance, exact rounding) and small numeric kernels
* ``operators``  DataFrame operators: cleaning, warehouse, measures, reports,
                 checks, regression, forecasting and geospatial analysis
* ``plans``      the named jobs that compose operators over a folder of raw tables
* ``streaming``  incremental, replay-safe ingestion of landed session days
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
