"""Alerts on daily KPIs that are missing or far from their own recent past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.time import DAY_SECONDS as D, DateRange, as_range, date_of_seconds


def kpi_alerts_daily(report: DataFrame, rng: DateRange | None = None, days: int = 28, limit: float = 3) -> DataFrame:
    """Each date and KPI of the range with its value, the mean and spread of the `days` dates before, and an alert.

    `report` has `period` and one column per KPI, and should begin `days` dates before the range.
    An alert means that the value is missing, or further from the mean than `limit` standard
    deviations. Dates that the report lacks count as missing.
    """
    rng = as_range(rng)
    kpis = [c for c in report.columns if c != "period"]
    calendar = report.sparkSession.range(rng.start_s // D - days, rng.end_s // D + 1).select("id", date_of_seconds(F.col("id") * D).alias("period"))
    values = calendar.join(report, "period", "left").select(
        "id", "period", F.inline(F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(k).cast("double").alias("value")) for k in kpis]))
    )
    past = Window.partitionBy("kpi").orderBy("id").rangeBetween(-days, -1)
    spread = (
        F.when(F.count("value").over(past) < 2, None)
        .when(F.min("value").over(past) == F.max("value").over(past), 0.0)
        .otherwise(F.stddev_samp("value").over(past))
    )
    checked = values.withColumn("mean", F.avg("value").over(past)).withColumn("sd", spread).where(F.col("id") >= rng.start_s // D)
    far = F.abs(F.col("value") - F.col("mean")) > limit * F.col("sd") + 0.000001
    return checked.select(
        "period", "kpi", "value", "mean", "sd", (F.col("value").isNull() | F.coalesce(far, F.lit(False))).alias("alert")
    ).orderBy("period", "kpi")
