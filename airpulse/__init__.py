"""airpulse: Spark-native analytics for fleets of indoor CO2 sensors.

The library is a set of plain functions over Spark DataFrames:

* ``airpulse.sources``   - table readers with declared schemas, gateway JSON parsing,
  small literal tables.
* ``airpulse.functions`` - column expressions: UTC calendar parts, air-quality bands,
  normal density, reproducible noise, value validity.
* ``airpulse.operators`` - DataFrame -> DataFrame steps: de-duplication, skew-safe
  series windows, trend and alert rules, runs, registry change feeds, sketches.
* ``airpulse.plans``     - the named jobs, each ``job(spark, tables_dir) -> DataFrame``.
* ``airpulse.streaming`` - Structured Streaming forms of ingestion, alerts and
  windowed aggregates.
"""

__version__ = "0.1.0"
