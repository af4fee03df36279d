"""Change feed of the daily threshold report: the rows that each day of loading added or changed.

Readers of the report take a load day's changes in place of the whole report.  The feed keeps full times, so it is also
the state from which the next load day goes on: older readings are not read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions import day_of, format_hour_minute, minutes_between
from roadpulse.operators.threshold import qualifying_readings, spans
from roadpulse.plans import sql_parts as q
from roadpulse.session import job_dir
from roadpulse.sources.tables import read_if_there
from roadpulse.sources.tables import readings as load_readings
from roadpulse.sources.tables import segment_roads as load_lookup

_TIMES = ["earliest_at", "latest_at", "old_earliest_at", "old_latest_at"]

FEED = T.StructType([
    T.StructField("segment", T.StringType()),
    T.StructField("day", T.DateType()),
    *[T.StructField(name, T.TimestampNTZType()) for name in _TIMES],
    T.StructField("load_day", T.DateType()),
])
"""The published changes, in one folder for each load day; the old times are NULL in a row that is new."""


def loaded_spans(readings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Earliest and latest qualifying time per load day, segment and day observed, among that load day's readings only."""
    found = qualifying_readings(readings, lookup, columns=["loaded_at"]).where(F.col("observed_at").isNotNull())
    found = found.select("segment", day_of("observed_at").alias("day"), day_of("loaded_at").alias("load_day"), "observed_at")
    return spans(found, ["segment", "day", "load_day"])


def changes(new: DataFrame) -> DataFrame:
    """Rows of ``new`` that widen the span known before (``old_earliest_at`` to ``old_latest_at``) or start one.

    Later loads can only widen a span, so these are the rows whose start or duration differs.
    """
    wider = F.col("old_earliest_at").isNull() | (F.col("earliest_at") < F.col("old_earliest_at")) | (F.col("latest_at") > F.col("old_latest_at"))
    earliest, latest = F.least("earliest_at", "old_earliest_at"), F.greatest("latest_at", "old_latest_at")
    return new.where(wider).withColumns({"earliest_at": earliest, "latest_at": latest}).select(*FEED.names)


def publish_all_changes(readings: DataFrame, lookup: DataFrame, path: str) -> None:
    """Write the feed of every load day in ``readings``, replacing the one at ``path``.

    Readings are reduced to one row per segment, day and load day first; only those rows are put in order.
    """
    before = Window.partitionBy("segment", "day").orderBy("load_day").rowsBetween(Window.unboundedPreceding, -1)
    new = loaded_spans(readings, lookup).withColumns({
        "old_earliest_at": F.min("earliest_at").over(before), "old_latest_at": F.max("latest_at").over(before)})
    changes(new).hint("rebalance", F.col("load_day")).write.mode("overwrite").partitionBy("load_day").parquet(path)


def publish_changes(readings: DataFrame, lookup: DataFrame, path: str, load_day: dt.date) -> None:
    """Write the changes of one load day to its own folder; a rerun replaces only that folder.

    Reads the readings loaded that day and the changes published for earlier days, nothing else.  A rerun without
    changes leaves the folder empty.
    """
    start = F.lit(load_day).cast("timestamp_ntz")
    loaded = readings.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < start + F.expr("INTERVAL 1 DAY")))
    spark = readings.sparkSession
    feed = read_if_there(spark, path, FEED)
    feed = spark.createDataFrame([], FEED) if feed is None else feed
    known = feed.where(F.col("load_day") < F.lit(load_day)).groupBy("segment", "day").agg(
        F.min("earliest_at").alias("old_earliest_at"), F.max("latest_at").alias("old_latest_at"))
    new = loaded_spans(loaded, lookup).join(known, ["segment", "day"], "left")
    changes(new).drop("load_day").write.mode("overwrite").parquet(f"{path}/load_day={load_day}")


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """The published changes as report rows, each beside its former values."""
    return spark.read.schema(FEED).parquet(path).select(
        "load_day", "segment", "day",
        format_hour_minute("earliest_at").alias("start_time"), minutes_between("earliest_at", "latest_at").alias("duration_min"),
        format_hour_minute("old_earliest_at").alias("old_start_time"), minutes_between("old_earliest_at", "old_latest_at").alias("old_duration_min"))


def daily_report_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the changes of every load day of the readings, and read them back."""
    path = job_dir(spark, "report_changes", fresh=True)
    publish_all_changes(load_readings(spark, tables_dir), load_lookup(spark, tables_dir), path)
    return read_changes(spark, path)


DAILY_REPORT_CHANGE_FEED_SQL = f"""
WITH hits AS (
  SELECT {q.key()} AS segment, {q.observed_at()} AS observed_at, CAST(loaded_at AS DATE) AS load_day FROM speed_readings
  WHERE speed_pct >= 50 AND {q.key()} IN (SELECT segment FROM segment_roads)),
loads AS (SELECT DISTINCT load_day, segment, CAST(observed_at AS DATE) AS day FROM hits WHERE observed_at IS NOT NULL),
reports AS (
  SELECT l.load_day, l.segment, l.day,
         strftime(min(observed_at), '%H:%M') AS start_time, {q.minutes('min(observed_at)', 'max(observed_at)')} AS duration_min,
         strftime(min(observed_at) FILTER (h.load_day < l.load_day), '%H:%M') AS old_start_time,
         {q.minutes('min(observed_at) FILTER (h.load_day < l.load_day)', 'max(observed_at) FILTER (h.load_day < l.load_day)')} AS old_duration_min
  FROM loads l JOIN hits h ON h.segment = l.segment AND CAST(h.observed_at AS DATE) = l.day AND h.load_day <= l.load_day
  GROUP BY 1, 2, 3)
SELECT * FROM reports WHERE start_time IS DISTINCT FROM old_start_time OR duration_min IS DISTINCT FROM old_duration_min
"""
