"""playpulse: game telemetry KPIs as Spark DataFrame transformations.

The package turns player, payment, gameplay and economy tables into daily and
range-level product metrics (active players, revenue per active and paying
player, level progress, booster and currency flow), builds the derived player
tables those metrics read, and keeps them current in batch or as streams.

Layout:
  functions  column expressions shared by every metric (dates, exact ratios, payloads)
  sources    declared table schemas and readers
  operators  pure DataFrame -> DataFrame metrics
  plans      jobs that read tables from a folder, run metrics and write results
  streaming  Structured Streaming versions of the ingest and daily aggregates
"""

from playpulse.functions.time import DateRange, DEFAULT_RANGE

__all__ = ["DateRange", "DEFAULT_RANGE"]
