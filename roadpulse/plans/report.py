"""The threshold-duration report and its variants.

The report answers: for each known road segment, when did its speed
percentage first stand at the threshold (50 by default) or more, and how many
minutes lie between its earliest and latest such reading?
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions import day_of, format_hour_minute, format_time_of_day, minutes_between, row_to_json
from roadpulse.operators.lookup import only_known, segment_roads_pairs, with_road
from roadpulse.operators.readings import keyed, with_baseline, with_observed_at
from roadpulse.operators.views import preview_rows, sql_over_view
from roadpulse.operators.threshold import (
    DEFAULT_THRESHOLD,
    above,
    qualifying_readings,
    spans,
    threshold_report,
    threshold_report_timestamps,
    threshold_sweep as sweep,
)
from roadpulse.plans import sql_parts as q
from roadpulse.schemas import REPORT_HEADER, SOURCE_COLUMNS, WEEK_TIME_COLUMNS
from roadpulse.session import job_dir, materialize
from roadpulse.sinks.files import publish_report
from roadpulse.sources.jdbc import named_readings
from roadpulse.sources.tables import readings as load_readings
from roadpulse.sources.tables import segment_roads as load_lookup


DEFAULT_RUN_AT = dt.datetime(2024, 4, 1, 6, 0, 0)
"""Run time used to stamp the archived copy when the caller gives none."""


def threshold_duration_report(
    spark: SparkSession,
    tables_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    run_at: dt.datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Per known segment: ``segment``, ``start_time`` ('HH:mm'), ``duration_min``; shortest first.

    Like the scheduled job, it publishes the report: an ordered CSV with a
    header replaces the previous one, and a copy is kept under the run's
    stamp in the run archive (both below the shared folder).  The returned
    report is the cached result itself, so it does not depend on the files.
    """
    report = threshold_report(load_readings(spark, tables_dir), load_lookup(spark, tables_dir), threshold).cache()
    base = job_dir(spark, "threshold_report")
    publish_report(report, f"{base}/latest", f"{base}/runs", run_at)
    return report


def publish_source_report(table: DataFrame, lookup: DataFrame, path: str, threshold: float = DEFAULT_THRESHOLD, strict: bool = False) -> DataFrame:
    """The report over the database's own table, published as one JSON object per line at ``path``.

    ``table`` has the database's column names, and so have the records.  With
    ``strict``, unreadable time text fails the job before earlier output is
    replaced.  Returns ``segment`` and ``record``, read back from the file.
    """
    report = materialize(threshold_report(named_readings(table), lookup, threshold, strict))
    records = report.select(*[F.col(column).alias(name) for name, column in REPORT_HEADER.items()])
    records.select(row_to_json(*REPORT_HEADER).alias("value")).write.mode("overwrite").text(path)
    written = table.sparkSession.read.text(path)
    key = next(name for name, column in REPORT_HEADER.items() if column == "segment")
    return written.select(F.from_json("value", f"`{key}` string")[key].alias("segment"), F.col("value").alias("record"))


def shortest_durations_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the report: segments with the shortest spans.

    The sort and limit plan as one top-k step, so only ``n`` rows per task
    travel to the final merge.
    """
    return preview_rows(threshold_report(load_readings(spark, tables_dir), load_lookup(spark, tables_dir)), n)


def threshold_report_with_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with the full earliest timestamp (``start_at``) instead of its time of day."""
    return threshold_report_timestamps(load_readings(spark, tables_dir), load_lookup(spark, tables_dir))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report at thresholds 50, 60, 70, 80 and 90, in long form."""
    return sweep(load_readings(spark, tables_dir), load_lookup(spark, tables_dir))


def threshold_report_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report per segment and calendar day, with distinct qualifying readings."""
    qual = qualifying_readings(load_readings(spark, tables_dir), load_lookup(spark, tables_dir), columns=["reading_id"])
    qual = qual.where(F.col("observed_at").isNotNull()).withColumn("day", day_of("observed_at"))
    agg = qual.groupBy("segment", "day").agg(
        F.min("observed_at").alias("earliest_at"),
        F.max("observed_at").alias("latest_at"),
        F.count_distinct("reading_id").alias("readings"),
    )
    return agg.select(
        "segment",
        "day",
        format_hour_minute("earliest_at").alias("start_time"),
        minutes_between("earliest_at", "latest_at").alias("duration_min"),
        "readings",
    )


def threshold_report_by_road(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per road: qualifying segments and readings, and the span of their times.

    Readings are reduced to one row per segment first; only those rows meet
    the lookup, so the join and the road aggregate handle a few rows per
    segment instead of every reading.
    """
    lookup = load_lookup(spark, tables_dir)
    qual = qualifying_readings(load_readings(spark, tables_dir), lookup, columns=["reading_id"])
    per_segment = qual.groupBy("segment").agg(
        F.count_distinct("reading_id").alias("readings"),
        F.min("observed_at").alias("earliest_at"),
        F.max("observed_at").alias("latest_at"),
    )
    per_road = per_segment.join(segment_roads_pairs(lookup), "segment").groupBy("road").agg(
        F.count("segment").alias("segments"),
        F.sum("readings").alias("readings"),
        F.min("earliest_at").alias("earliest_at"),
        F.max("latest_at").alias("latest_at"),
    )
    return per_road.select(
        "road", "segments", "readings", "earliest_at", "latest_at",
        minutes_between("earliest_at", "latest_at").alias("duration_min"),
    )


def top_segments_per_road(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per road, the ``k`` segments with the longest span at or above the threshold.

    Spans are computed per segment first; the ranking window then runs over
    one row per (road, segment), a table as small as the lookup.
    """
    lookup = load_lookup(spark, tables_dir)
    qual = qualifying_readings(load_readings(spark, tables_dir), lookup)
    per_segment = spans(qual, ["segment"]).where(F.col("earliest_at").isNotNull())
    per_segment = per_segment.select("segment", minutes_between("earliest_at", "latest_at").alias("duration_min"))
    ranked = per_segment.join(segment_roads_pairs(lookup), "segment").withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("road").orderBy(F.col("duration_min").desc(), F.col("segment").asc())),
    )
    return ranked.where(F.col("rank") <= k).select("road", F.col("rank").cast("int"), "segment", "duration_min")


def segments_never_above_threshold(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Known segments with readings but none at or above the threshold."""
    lookup = load_lookup(spark, tables_dir)
    df = only_known(keyed(load_readings(spark, tables_dir), ["reading_id", "speed_pct"]), lookup)
    agg = df.groupBy("segment").agg(
        F.count_distinct("reading_id").alias("readings"),
        F.max("speed_pct").alias("max_pct"),
        F.count_if(above("speed_pct", threshold)).alias("_above"),
    )
    return agg.where(F.col("_above") == 0).drop("_above")


def observations_projection(spark: SparkSession, tables_dir: str, view: str = "speed_readings") -> DataFrame:
    """The 28 source columns with a trimmed key and ``baseline_speed``, through SQL over a view."""
    others = ", ".join(c for c in SOURCE_COLUMNS if c != "segment")
    weeks = " + ".join(f"CAST(week_speed_{i} AS DOUBLE)" for i in range(1, 13))
    return sql_over_view(
        load_readings(spark, tables_dir), view,
        f"SELECT reading_id, btrim(segment, ' ') AS segment, {others}, ({weeks}) / 12.0D AS baseline_speed FROM {view}",
    )


def project_enriched(df: DataFrame, *more) -> DataFrame:
    """Narrow joined readings to what the report's detail shows, and ``more``."""
    return df.select("reading_id", "segment", "speed", "observed_text", "speed_pct", "baseline_speed", "road", *more)


def qualifying_observations(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every qualifying reading with its road, baseline speed and time of day.

    One row per reading row and matching lookup line, so a segment filed
    under two roads appears twice; copies of a reading stay.
    """
    cols = ["reading_id", "speed", "observed_text", "speed_pct", *[f"week_speed_{i}" for i in range(1, 13)]]
    df = keyed(load_readings(spark, tables_dir).where(above("speed_pct", threshold)), cols)
    df = with_observed_at(with_baseline(with_road(df, load_lookup(spark, tables_dir))))
    return project_enriched(df, "observed_at", format_time_of_day("observed_at").alias("time_of_day"))


def enriched_history(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Qualifying readings with road, baseline speed and all twelve weekly time labels."""
    cols = ["reading_id", "speed", "observed_text", *WEEK_TIME_COLUMNS, "speed_pct", *[f"week_speed_{i}" for i in range(1, 13)]]
    df = keyed(load_readings(spark, tables_dir).where(above("speed_pct", threshold)), cols)
    df = with_baseline(with_road(df, load_lookup(spark, tables_dir)))
    return df.select("reading_id", "segment", "speed", "observed_text", *WEEK_TIME_COLUMNS, "speed_pct", "baseline_speed", "road")


def road_threshold_timeline(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per road and day: how many of its segments reported, and how many of them reached the threshold.

    Readings are reduced to one row per (segment, day) first, carrying
    whether any reading that day qualified; only those rows meet the lookup.
    """
    lookup = load_lookup(spark, tables_dir)
    df = keyed(load_readings(spark, tables_dir).where(F.col("observed_text").isNotNull()), ["observed_text", "speed_pct"])
    df = with_observed_at(only_known(df, lookup)).where(F.col("observed_at").isNotNull())
    per_segment = df.groupBy("segment", day_of("observed_at").alias("day")).agg(
        F.max(F.coalesce(above("speed_pct", threshold), F.lit(False))).alias("reached"))
    per_road = per_segment.join(segment_roads_pairs(lookup), "segment").groupBy("road", "day").agg(
        F.count("*").alias("segments"), F.count_if("reached").alias("segments_above"))
    return per_road.select("road", "day", "segments", "segments_above",
                           (F.col("segments_above") / F.col("segments")).alias("share_above"))


# --- DuckDB statements restating the results -------------------------------------------

_QUAL = (
    f"SELECT {q.key()} AS segment, {q.observed_at()} AS observed_at, r.* EXCLUDE (segment) "
    f"FROM speed_readings r WHERE speed_pct >= 50 "
    f"AND {q.key()} IN (SELECT segment FROM segment_roads WHERE segment IS NOT NULL)"
)

THRESHOLD_DURATION_REPORT_SQL = f"""
SELECT segment, strftime(min(observed_at), '%H:%M') AS start_time,
       {q.minutes('min(observed_at)', 'max(observed_at)')} AS duration_min
FROM ({_QUAL}) GROUP BY segment
ORDER BY duration_min ASC NULLS FIRST, segment
"""

SHORTEST_DURATIONS_PREVIEW_SQL = f"SELECT * FROM ({THRESHOLD_DURATION_REPORT_SQL}) ORDER BY duration_min ASC NULLS FIRST, segment LIMIT 20"

THRESHOLD_REPORT_WITH_TIMESTAMP_SQL = f"""
SELECT segment, min(observed_at) AS start_at, {q.minutes('min(observed_at)', 'max(observed_at)')} AS duration_min
FROM ({_QUAL}) GROUP BY segment
"""

THRESHOLD_SWEEP_SQL = f"""
SELECT t.threshold, {q.key('r.segment')} AS segment,
       strftime(min({q.observed_at('r.observed_text')}), '%H:%M') AS start_time,
       {q.minutes(f"min({q.observed_at('r.observed_text')})", f"max({q.observed_at('r.observed_text')})")} AS duration_min
FROM speed_readings r, (VALUES (50), (60), (70), (80), (90)) t(threshold)
WHERE r.speed_pct >= t.threshold
  AND {q.key('r.segment')} IN (SELECT segment FROM segment_roads WHERE segment IS NOT NULL)
GROUP BY 1, 2
"""

THRESHOLD_REPORT_DAILY_SQL = f"""
SELECT segment, CAST(observed_at AS DATE) AS day, strftime(min(observed_at), '%H:%M') AS start_time,
       {q.minutes('min(observed_at)', 'max(observed_at)')} AS duration_min, count(DISTINCT reading_id) AS readings
FROM ({_QUAL}) WHERE observed_at IS NOT NULL GROUP BY 1, 2
"""

THRESHOLD_REPORT_BY_ROAD_SQL = f"""
SELECT l.road, count(DISTINCT x.segment) AS segments, count(DISTINCT x.reading_id) AS readings,
       min(x.observed_at) AS earliest_at, max(x.observed_at) AS latest_at,
       {q.minutes('min(x.observed_at)', 'max(x.observed_at)')} AS duration_min
FROM ({_QUAL}) x JOIN (SELECT DISTINCT segment, road FROM segment_roads) l ON l.segment = x.segment
GROUP BY l.road
"""

TOP_SEGMENTS_PER_ROAD_SQL = f"""
WITH s AS (
  SELECT segment, {q.minutes('min(observed_at)', 'max(observed_at)')} AS duration_min
  FROM ({_QUAL}) GROUP BY segment HAVING min(observed_at) IS NOT NULL
), r AS (
  SELECT l.road, s.segment, s.duration_min,
         row_number() OVER (PARTITION BY l.road ORDER BY s.duration_min DESC, s.segment ASC) AS rank
  FROM s JOIN (SELECT DISTINCT segment, road FROM segment_roads) l ON l.segment = s.segment
)
SELECT road, CAST(rank AS INTEGER) AS rank, segment, duration_min FROM r WHERE rank <= 3
"""

SEGMENTS_NEVER_ABOVE_THRESHOLD_SQL = f"""
SELECT {q.key()} AS segment, count(DISTINCT reading_id) AS readings, max(speed_pct) AS max_pct
FROM speed_readings
WHERE {q.key()} IN (SELECT segment FROM segment_roads WHERE segment IS NOT NULL)
GROUP BY 1 HAVING count(*) FILTER (WHERE speed_pct >= 50) = 0
"""

OBSERVATIONS_PROJECTION_SQL = f"""
SELECT reading_id, {q.key()} AS segment, {', '.join(c for c in SOURCE_COLUMNS if c != 'segment')},
       {q.baseline()} AS baseline_speed
FROM speed_readings
"""

QUALIFYING_OBSERVATIONS_SQL = f"""
SELECT x.reading_id, x.segment, x.speed, x.observed_text, x.speed_pct, {q.baseline()} AS baseline_speed, l.road,
       x.observed_at, strftime(x.observed_at, '%H:%M:%S') AS time_of_day
FROM ({_QUAL}) x JOIN segment_roads l ON l.segment = x.segment
"""

ENRICHED_HISTORY_SQL = f"""
SELECT x.reading_id, x.segment, x.speed, x.observed_text, {', '.join('x.' + c for c in WEEK_TIME_COLUMNS)},
       x.speed_pct, {q.baseline()} AS baseline_speed, l.road
FROM ({_QUAL}) x JOIN segment_roads l ON l.segment = x.segment
"""

ROAD_THRESHOLD_TIMELINE_SQL = f"""
WITH d AS (
  SELECT {q.key()} AS segment, CAST({q.observed_at()} AS DATE) AS day, bool_or(coalesce(speed_pct >= 50, false)) AS reached
  FROM speed_readings
  WHERE {q.observed_at()} IS NOT NULL AND {q.key()} IN (SELECT segment FROM segment_roads WHERE segment IS NOT NULL)
  GROUP BY 1, 2
)
SELECT l.road, d.day, count(*) AS segments, count(*) FILTER (WHERE d.reached) AS segments_above,
       count(*) FILTER (WHERE d.reached) / count(*) AS share_above
FROM d JOIN (SELECT DISTINCT segment, road FROM segment_roads WHERE segment IS NOT NULL) l USING (segment)
GROUP BY 1, 2
"""
