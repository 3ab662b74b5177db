"""tripmart: a Spark-native trip warehouse, reporting and demand-forecasting library.

Layers:

* ``tripmart.sources``   declared-schema readers, the warehouse table store and CSV hand-offs.
* ``tripmart.functions`` column expressions shared by every layer (durations, calendars,
  rounding, code labels).
* ``tripmart.operators`` DataFrame -> DataFrame operators: cleaning, the star schema,
  reports and BI measures, data checks, daily-series preparation and forecasting.
* ``tripmart.plans``     named jobs that read the input tables from a folder and run one
  report, check, build or forecast end to end.
* ``tripmart.streaming`` Structured Streaming versions of the daily and hourly counts.
"""

__version__ = "0.1.0"
