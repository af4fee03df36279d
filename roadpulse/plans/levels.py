"""Lasting changes of a segment's speed level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions import day_of
from roadpulse.operators.readings import timed_segment_readings
from roadpulse.plans import sql_parts as q
from roadpulse.sources.tables import readings as load_readings

LEAST_DAYS = 7
"""Days with readings that each level must last."""
LEVEL = 1e-6
"""A series within so narrow a band has no shift."""
TIE = 1e-9


def segment_level_shifts(spark: SparkSession, tables_dir: str, least_days: int = LEAST_DAYS) -> DataFrame:
    """Per segment: the day on which its daily mean speed most clearly moved to another level.

    Readings shrink to one row per segment and day; one pass over cumulative
    sums then rates every split by the share of the variation it explains.
    """
    df = timed_segment_readings(load_readings(spark, tables_dir).where(F.col("speed").isNotNull()), ["speed"])
    days = df.groupBy("segment", day_of("observed_at").alias("day")).agg(F.avg("speed").alias("mean"))
    whole = Window.partitionBy("segment")
    before = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # Sums of distances from the segment's mean stay small, so no digits are lost for nearly constant series.
    apart = days.withColumn("center", F.avg("mean").over(whole)).withColumn("off", F.col("mean") - F.col("center"))
    splits = apart.select(
        "segment", "day", "center", F.count("*").over(before).alias("days_before"), F.sum("off").over(before).alias("sum"),
        F.count("*").over(whole).alias("n"), F.sum(F.col("off") ** 2).over(whole).alias("all"), (F.max("mean").over(whole) - F.min("mean").over(whole)).alias("band"))
    after = F.col("n") - F.col("days_before")
    rated = (splits.where((F.col("band") > LEVEL) & (F.col("days_before") >= least_days) & (after >= least_days))
             .withColumn("explained", F.col("sum") ** 2 * (1 / F.col("days_before") + 1 / after) / F.col("all"))
             .withColumn("best", F.max("explained").over(whole)))
    return (rated.where(F.col("explained") >= F.col("best") - TIE).groupBy("segment").agg(F.min_by(F.struct("*"), "day").alias("s"))
            .select("segment", F.col("s.day").alias("shift_day"), "s.days_before", (F.col("s.n") - F.col("s.days_before")).alias("days_after"),
                    (F.col("s.center") + F.col("s.sum") / F.col("s.days_before")).alias("mean_before"),
                    (F.col("s.center") - F.col("s.sum") / (F.col("s.n") - F.col("s.days_before"))).alias("mean_after"), "s.explained"))


SEGMENT_LEVEL_SHIFTS_SQL = f"""
WITH days AS (
  SELECT {q.key()} AS segment, CAST({q.observed_at()} AS DATE) AS day, avg(speed) AS mean FROM {q.DEDUP}
  WHERE segment IS NOT NULL AND speed IS NOT NULL AND {q.observed_at()} IS NOT NULL GROUP BY 1, 2),
sides AS (
  SELECT a.segment, a.day AS shift_day, count(*) FILTER (b.day < a.day) AS days_before, count(*) FILTER (b.day >= a.day) AS days_after,
         avg(b.mean) FILTER (b.day < a.day) AS mean_before, avg(b.mean) FILTER (b.day >= a.day) AS mean_after,
         1 - (var_pop(b.mean) FILTER (b.day < a.day) * count(*) FILTER (b.day < a.day) + var_pop(b.mean) FILTER (b.day >= a.day) * count(*) FILTER (b.day >= a.day))
             / nullif(var_pop(b.mean) * count(*), 0) AS explained
  FROM days a JOIN days b USING (segment) GROUP BY 1, 2 HAVING max(b.mean) - min(b.mean) > 0.000001),
possible AS (SELECT * FROM sides WHERE days_before >= 7 AND days_after >= 7 QUALIFY explained >= max(explained) OVER (PARTITION BY segment) - 0.000000001)
SELECT * FROM possible QUALIFY row_number() OVER (PARTITION BY segment ORDER BY shift_day) = 1
"""
