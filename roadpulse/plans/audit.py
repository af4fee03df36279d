"""Audit of archived reports: each run against the report that its readings gave at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions import day_of, format_hour_minute, format_run_stamp, minutes_between, parse_run_stamp
from roadpulse.operators.lookup import bounded_side
from roadpulse.operators.threshold import qualifying_readings
from roadpulse.plans import sql_parts as q
from roadpulse.plans.history import typed_report_lines
from roadpulse.sources.tables import readings as load_readings
from roadpulse.sources.tables import saved_reports as load_saved
from roadpulse.sources.tables import segment_roads as load_lookup


def reports_as_of(readings: DataFrame, lookup: DataFrame, runs: DataFrame) -> DataFrame:
    """The threshold report of every run, from the readings loaded by then.

    ``runs`` has ``run_at``, the time that each run started.  Each reading is sorted into
    the gap before the first run that saw it and the gaps are reduced once;
    their earliest and latest times then carry over to the later runs.  A
    reading is read once, however many runs saw it.
    """
    in_time = Window.orderBy("run_at")
    runs = runs.select("run_at", F.row_number().over(in_time).alias("run"), F.lag("run_at").over(in_time).alias("after"))
    first, last = runs.agg(F.min("run_at"), F.max("run")).first()
    if first is None:
        return runs.select(format_run_stamp("run_at").alias("run_stamp"), F.lit("").alias("segment"), F.lit("").alias("recomputed_start"), F.lit(0.0).alias("recomputed_duration"))
    start = F.lit(first).cast("timestamp_ntz")
    # A gap is found by its days, so readings and gaps meet by an equi-join.
    gaps = runs.withColumn("day", F.explode(F.sequence(day_of(F.coalesce("after", "run_at")), day_of("run_at")))).select("day", "after", "run_at", "run")
    found = qualifying_readings(readings, lookup, columns=["loaded_at"]).withColumn("day", day_of(F.greatest("loaded_at", start)))
    inside = (F.col("after").isNull() | (F.col("loaded_at") > F.col("after"))) & (F.col("loaded_at") <= F.col("run_at"))
    new = (found.join(bounded_side(gaps), "day").where(inside).groupBy("segment", "run")
           .agg(F.min("observed_at").alias("earliest"), F.max("observed_at").alias("latest")))
    by_run = Window.partitionBy("segment").orderBy("run")
    upto = by_run.rowsBetween(Window.unboundedPreceding, 0)
    known = new.select("segment", F.min("earliest").over(upto).alias("earliest"), F.max("latest").over(upto).alias("latest"),
                       "run", F.coalesce(F.lead("run").over(by_run) - 1, F.lit(last)).alias("until"))
    known = known.select("segment", "earliest", "latest", F.explode(F.sequence("run", "until")).alias("run"))
    return known.join(bounded_side(runs.select("run", format_run_stamp("run_at").alias("run_stamp"))), "run").select(
        "run_stamp", "segment", format_hour_minute("earliest").alias("recomputed_start"), minutes_between("earliest", "latest").alias("recomputed_duration"))


def saved_report_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived report line beside the recomputed one: same, changed, missing or extra.

    Shows which reports were wrong when they were written, and which only
    look wrong because corrections were loaded later.
    """
    saved = typed_report_lines(load_saved(spark, tables_dir)).where(parse_run_stamp("run_stamp").isNotNull())
    lines = saved.groupBy("run_stamp", "segment").agg(F.max(F.struct("duration_min", "start_time")).alias("s")).select(
        "run_stamp", "segment", F.col("s.start_time").alias("saved_start"), F.col("s.duration_min").alias("saved_duration"), F.lit(True).alias("_saved"))
    runs = saved.select(parse_run_stamp("run_stamp").alias("run_at")).distinct()
    again = reports_as_of(load_readings(spark, tables_dir), load_lookup(spark, tables_dir), runs).withColumn("_again", F.lit(True))
    same = F.col("saved_start").eqNullSafe(F.col("recomputed_start")) & F.col("saved_duration").eqNullSafe(F.col("recomputed_duration"))
    status = F.when(F.col("_again").isNull(), "extra").when(F.col("_saved").isNull(), "missing").when(same, "same").otherwise("changed")
    return lines.join(again, ["run_stamp", "segment"], "full").select(
        "run_stamp", "segment", status.alias("status"), "saved_start", "saved_duration", "recomputed_start", "recomputed_duration")


SAVED_REPORT_AUDIT_SQL = f"""
WITH typed AS (
  SELECT run_stamp, try_strptime(run_stamp, '%Y-%m-%d_%H-%M-%S') AS run_at, segment, nullif(start_time, '') AS start_time,
         {q.decimal_text('duration_text')} AS duration FROM saved_reports),
saved AS (
  SELECT * FROM typed WHERE run_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_stamp, segment ORDER BY duration DESC NULLS LAST, start_time DESC NULLS LAST) = 1),
hits AS (
  SELECT {q.key()} AS segment, {q.observed_at()} AS observed_at, loaded_at FROM speed_readings
  WHERE speed_pct >= 50 AND {q.key()} IN (SELECT segment FROM segment_roads)),
again AS (
  SELECT run_stamp, h.segment, strftime(min(observed_at), '%H:%M') AS start_time, {q.minutes('min(observed_at)', 'max(observed_at)')} AS duration
  FROM (SELECT DISTINCT run_stamp, run_at FROM saved) r JOIN hits h ON h.loaded_at <= r.run_at GROUP BY 1, 2)
SELECT run_stamp, segment,
       CASE WHEN a.segment IS NULL THEN 'extra' WHEN s.segment IS NULL THEN 'missing'
            WHEN s.start_time IS NOT DISTINCT FROM a.start_time AND s.duration IS NOT DISTINCT FROM a.duration THEN 'same' ELSE 'changed' END AS status,
       s.start_time AS saved_start, s.duration AS saved_duration, a.start_time AS recomputed_start, a.duration AS recomputed_duration
FROM saved s FULL JOIN again a USING (run_stamp, segment)
"""
