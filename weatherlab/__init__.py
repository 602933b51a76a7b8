"""Spark-native analytics for daily weather observations.

The library turns landed station-day observations, a station registry and raw
delivered CSV lines into the tables a climate team works with: a current
observation table, monthly and seasonal climate statistics, dashboard views,
data-quality audits, evapotranspiration models and streaming upkeep of the
same results.

Layout:

* ``weatherlab.functions`` - column expressions (date parsing, calendar
  fields, exact rounding, CSV field handling).
* ``weatherlab.sources`` - readers and writers: the landed tables, delivered
  CSV lines, text reports, CSV exports and catalog tables.
* ``weatherlab.operators`` - DataFrame -> DataFrame operators.
* ``weatherlab.models`` - evapotranspiration modelling with Spark MLlib.
* ``weatherlab.plans`` - end-to-end queries taking ``(spark, data_dir)`` and
  command-line jobs taking input and output locations.
* ``weatherlab.streaming`` - Structured Streaming jobs that keep the current
  table and its summaries up to date.
"""

__all__ = ["functions", "sources", "operators", "models", "plans", "streaming"]
