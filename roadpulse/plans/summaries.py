"""Stored daily summaries of each road, from which any span of days is answered without its readings.

A summary holds mergeable sketches: one of the speed percentages for their percentiles, and two that count distinct
readings and segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import day_of
from roadpulse.operators.lookup import bounded_side, segment_roads_pairs
from roadpulse.operators.readings import timed_segment_readings
from roadpulse.session import job_dir
from roadpulse.sources.tables import readings as load_readings
from roadpulse.sources.tables import segment_roads as load_lookup

RANKS = 800
"""Size of a percentile sketch; its ranks are off by about 0.4 percent."""
COUNTERS = 13
"""Logarithm of a distinct counter's size; its counts are off by about 1 percent."""


def store_daily_summaries(readings: DataFrame, lookup: DataFrame, path: str) -> None:
    """Write one summary per road and day of ``readings`` below ``path``.

    Only the days that ``readings`` holds are replaced, so a day is redone by passing all its readings again.
    """
    df = timed_segment_readings(readings.where(F.col("speed_pct").isNotNull()), ["speed_pct"])
    roads = bounded_side(segment_roads_pairs(lookup).where(F.col("road").isNotNull()))
    daily = df.join(roads, "segment").groupBy("road", day_of("observed_at").alias("day")).agg(
        F.kll_sketch_agg_double(F.col("speed_pct").cast("double"), F.lit(RANKS)).alias("pct"),
        F.hll_sketch_agg("reading_id", F.lit(COUNTERS)).alias("readings"), F.hll_sketch_agg("segment", F.lit(COUNTERS)).alias("segments"))
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def summarize(daily: DataFrame, *keys) -> DataFrame:
    """Distinct readings and segments, median and 85th percentile of the stored days of each group."""
    merged = daily.groupBy(*keys).agg(F.hll_union_agg("readings").alias("r"), F.hll_union_agg("segments").alias("s"), F.kll_merge_agg_double("pct").alias("p"))
    names = [c for c in merged.columns if c not in "rsp"]
    return merged.select(*names, F.hll_sketch_estimate("r").alias("readings"), F.hll_sketch_estimate("s").alias("segments"),
                         *[F.kll_sketch_get_quantile_double("p", F.lit(p)).alias(f"p{p * 100:.0f}") for p in (0.5, 0.85)])


def daily_sketch_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily summaries of all readings, and answer each road's calendar months from them."""
    path = job_dir(spark, "daily_summaries", fresh=True)
    store_daily_summaries(load_readings(spark, tables_dir), load_lookup(spark, tables_dir), path)
    return summarize(spark.read.parquet(path), "road", F.trunc("day", "month").alias("month"))
