"""Readers for the telemetry tables of one folder.

A table `name` lives at `<base>/<name>.parquet`: a single Parquet file or a
folder of files, optionally partitioned by its storage column (`day`, or `hour`
for snapshots). Tables are always read with their declared schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from playpulse.sources.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one telemetry table with its declared schema."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(base, name))
    return df.select(*schema.fieldNames())


@dataclass
class GameTables:
    """Lazy access to the telemetry tables of one folder; each table is read once."""

    spark: SparkSession
    base: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
