"""Saved-report jobs: converting report files, archiving runs, and reading run history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions import parse_decimal_text, parse_run_stamp
from roadpulse.operators.threshold import threshold_report
from roadpulse.plans import sql_parts as q
from roadpulse.schemas import READINGS
from roadpulse.session import job_dir
from roadpulse.sinks.files import publish_report, sink_json_lines
from roadpulse.sources.delimited import scan_segment_lookup
from roadpulse.sources.reports import scan_archive_text, scan_report_archive
from roadpulse.sources.tables import readings as load_readings
from roadpulse.sources.tables import saved_reports as load_saved
from roadpulse.sources.tables import segment_roads as load_lookup

DEFAULT_RUN_AT = dt.datetime(2024, 4, 1, 6, 0, 0)

JSON_REPORT = T.StructType(
    [
        T.StructField("run_stamp", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("duration_min", T.DoubleType()),
    ]
)


def typed_report_lines(lines: DataFrame) -> DataFrame:
    """Saved report lines with empty start times as NULL and the duration as a number.

    Empty or non-numeric duration text (such as 'n/a') becomes NULL.
    """
    return lines.select(
        "run_stamp",
        "segment",
        F.when(F.col("start_time") != "", F.col("start_time")).alias("start_time"),
        parse_decimal_text("duration_text").alias("duration_min"),
    )


def convert_report_csv_to_json(spark: SparkSession, csv_root: str, json_path: str) -> tuple[DataFrame, int]:
    """Read every part file of every archived report run, write it as JSON Lines.

    Returns the written rows (read back) and how many have a non-numeric
    duration.
    """
    lines = scan_archive_text(spark, csv_root).withColumnRenamed("duration_min", "duration_text")
    sink_json_lines(typed_report_lines(lines), json_path)
    written = spark.read.schema(JSON_REPORT).json(json_path)
    bad = written.where(F.col("duration_min").isNull()).count()
    return written, bad


def publish_threshold_report(
    spark: SparkSession,
    readings: DataFrame,
    lookup: DataFrame,
    report_path: str,
    archive_root: str,
    run_at: dt.datetime,
) -> str:
    """Compute the report, write it as an ordered CSV, and keep a copy under the run's stamp.

    The report has one row per segment, so it is cached once and feeds both
    sinks without rereading the readings table.
    """
    report = threshold_report(readings, lookup).cache()
    try:
        return publish_report(report, report_path, archive_root, run_at)
    finally:
        report.unpersist()


def run_threshold_report_job(
    spark: SparkSession,
    readings_path: str,
    lookup_path: str,
    report_path: str,
    archive_root: str,
    run_at: dt.datetime,
    threshold: float = 50.0,
) -> str:
    """The scheduled report job, from files to files.

    Reads the readings table (Parquet, with the declared schema) and the
    `;`-separated lookup file (header checked, all text), writes the report
    as an ordered CSV replacing the previous one, and keeps a copy under
    the run's stamp.  Returns the stamp.
    """
    readings = spark.read.schema(READINGS).parquet(readings_path)
    lookup = scan_segment_lookup(spark, lookup_path)
    report = threshold_report(readings, lookup, threshold).cache()
    try:
        return publish_report(report, report_path, archive_root, run_at)
    finally:
        report.unpersist()


def report_run_archive(spark: SparkSession, tables_dir: str, run_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Archive the report under ``run_at``'s stamp and return that run's rows read back."""
    base = job_dir(spark, "report_archive")
    stamp = publish_threshold_report(
        spark, load_readings(spark, tables_dir), load_lookup(spark, tables_dir),
        f"{base}/latest", f"{base}/runs", run_at,
    )
    runs = scan_report_archive(spark, f"{base}/runs")
    return runs.where(F.col("run_stamp") == F.lit(stamp)).select("run_stamp", "segment", "start_time", "duration_min")


def run_history(lines: DataFrame) -> DataFrame:
    """One row per run and segment; conflicting lines resolve to the greatest duration."""
    typed = typed_report_lines(lines)
    rank = F.struct(
        F.col("duration_min").isNotNull(), F.coalesce(F.col("duration_min"), F.lit(0.0)),
        F.col("start_time").isNotNull(), F.coalesce(F.col("start_time"), F.lit("")),
    )
    best = typed.groupBy("run_stamp", "segment").agg(
        F.max_by(F.struct("start_time", "duration_min"), rank).alias("b"))
    return best.select("run_stamp", parse_run_stamp("run_stamp").alias("run_at"), "segment",
                       "b.start_time", "b.duration_min")


def saved_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived run as one typed table, one row per run and segment."""
    return run_history(load_saved(spark, tables_dir))


def report_run_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the last two runs: segments that appeared, vanished, changed or stayed.

    The two newest stamps are found by an aggregate over the distinct stamps
    (a handful of values), then used as literal filters, which prune an
    archive partitioned by stamp down to two folders.
    """
    lines = load_saved(spark, tables_dir)
    stamps = [r[0] for r in lines.select("run_stamp").distinct().orderBy(F.col("run_stamp").desc()).limit(2).collect()]
    new_stamp = stamps[0] if stamps else None
    old_stamp = stamps[1] if len(stamps) > 1 else None

    def durations(stamp):
        sel = typed_report_lines(lines.where(F.col("run_stamp") == F.lit(stamp)))
        return sel.groupBy("segment").agg(F.max("duration_min").alias("d"))

    if new_stamp is None:
        empty = T.StructType([T.StructField("segment", T.StringType()), T.StructField("status", T.StringType()),
                              T.StructField("old_duration", T.DoubleType()), T.StructField("new_duration", T.DoubleType())])
        return spark.createDataFrame([], empty)
    new = durations(new_stamp).select("segment", F.col("d").alias("new_duration"), F.lit(True).alias("in_new"))
    if old_stamp is None:
        old = new.where(F.lit(False)).select("segment", F.col("new_duration").alias("old_duration"),
                                             F.lit(True).alias("in_old"))
    else:
        old = durations(old_stamp).select("segment", F.col("d").alias("old_duration"), F.lit(True).alias("in_old"))
    both = old.join(new, "segment", "full")
    status = (
        F.when(F.col("in_old").isNull(), F.lit("new"))
        .when(F.col("in_new").isNull(), F.lit("gone"))
        .when(~F.col("old_duration").eqNullSafe(F.col("new_duration")), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return both.select("segment", status.alias("status"), "old_duration", "new_duration")


def segment_report_history_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment: runs listing it, runs with a number, and min/max/mean duration over runs."""
    typed = typed_report_lines(load_saved(spark, tables_dir))
    pairs = typed.select("segment", "run_stamp", "duration_min").distinct()
    agg = pairs.groupBy("segment").agg(
        F.count_distinct("run_stamp").alias("runs"),
        F.count_distinct(F.when(F.col("duration_min").isNotNull(), F.col("run_stamp"))).alias("numeric_runs"),
        F.min("duration_min").alias("min_duration"),
        F.max("duration_min").alias("max_duration"),
        F.avg("duration_min").alias("mean_duration"),
        F.max("run_stamp").alias("last_run"),
    )
    return agg


# --- DuckDB statements restating the results -------------------------------------------

_TYPED_LINES = (
    f"(SELECT run_stamp, segment, CASE WHEN start_time <> '' THEN start_time END AS start_time, "
    f"{q.decimal_text('duration_text')} AS duration_min FROM saved_reports)"
)

REPORT_CSV_TO_JSON_SQL = f"SELECT * FROM {_TYPED_LINES}"

SAVED_REPORT_HISTORY_SQL = f"""
SELECT run_stamp, strptime(run_stamp, '%Y-%m-%d_%H-%M-%S') AS run_at, segment,
       arg_max(start_time, (duration_min IS NOT NULL, coalesce(duration_min, 0.0), start_time IS NOT NULL, coalesce(start_time, ''))) AS start_time,
       max(duration_min) AS duration_min
FROM {_TYPED_LINES} GROUP BY run_stamp, segment
"""

REPORT_RUN_DIFF_SQL = f"""
WITH s AS (SELECT DISTINCT run_stamp FROM saved_reports ORDER BY run_stamp DESC LIMIT 2),
n AS (SELECT segment, max(duration_min) AS d FROM {_TYPED_LINES} WHERE run_stamp = (SELECT max(run_stamp) FROM s) GROUP BY 1),
o AS (SELECT segment, max(duration_min) AS d FROM {_TYPED_LINES}
      WHERE (SELECT count(*) FROM s) = 2 AND run_stamp = (SELECT min(run_stamp) FROM s) GROUP BY 1)
SELECT coalesce(o.segment, n.segment) AS segment,
       CASE WHEN o.segment IS NULL THEN 'new' WHEN n.segment IS NULL THEN 'gone'
            WHEN o.d IS DISTINCT FROM n.d THEN 'changed' ELSE 'same' END AS status,
       o.d AS old_duration, n.d AS new_duration
FROM o FULL JOIN n ON o.segment = n.segment
"""

SEGMENT_REPORT_HISTORY_STATS_SQL = f"""
WITH p AS (SELECT DISTINCT segment, run_stamp, duration_min FROM {_TYPED_LINES})
SELECT segment, count(DISTINCT run_stamp) AS runs, count(DISTINCT run_stamp) FILTER (WHERE duration_min IS NOT NULL) AS numeric_runs,
       min(duration_min) AS min_duration, max(duration_min) AS max_duration, avg(duration_min) AS mean_duration,
       max(run_stamp) AS last_run
FROM p GROUP BY segment
"""

REPORT_RUN_ARCHIVE_SQL = f"""
SELECT '2024-04-01_06-00-00' AS run_stamp, * FROM (
  SELECT segment, strftime(min(observed_at), '%H:%M') AS start_time,
         {q.minutes('min(observed_at)', 'max(observed_at)')} AS duration_min
  FROM (SELECT {q.key()} AS segment, {q.observed_at()} AS observed_at FROM speed_readings
        WHERE speed_pct >= 50 AND {q.key()} IN (SELECT segment FROM segment_roads WHERE segment IS NOT NULL))
  GROUP BY segment
)
"""
