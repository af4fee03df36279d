"""Data-quality jobs: unknown and conflicting keys, fault counts, dedup and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions import parse_observed_time, trim_key
from roadpulse.operators.lookup import bounded_side, known_segments, only_unknown, with_known_flag
from roadpulse.operators.readings import keyed
from roadpulse.plans import sql_parts as q
from roadpulse.schemas import READINGS, WEEK_SPEED_COLUMNS
from roadpulse.session import job_dir
from roadpulse.sources.tables import readings as load_readings
from roadpulse.sources.tables import segment_roads as load_lookup

REASONS = ("null_segment", "unknown_segment", "bad_time", "null_pct")
"""Why a reading cannot feed the report, in the order the checks apply."""

CLEAN = "clean"
"""Outcome of a reading that passes them all."""


def unknown_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed segment names that match no lookup entry, with reading counts and load times."""
    df = keyed(load_readings(spark, tables_dir).where(F.col("segment").isNotNull()), ["reading_id", "loaded_at"])
    return only_unknown(df, load_lookup(spark, tables_dir)).groupBy("segment").agg(
        F.count_distinct("reading_id").alias("readings"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def lookup_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup segments filed under two or more distinct roads."""
    lk = load_lookup(spark, tables_dir).where(F.col("segment").isNotNull())
    g = lk.groupBy("segment").agg(
        F.array_sort(F.collect_set("road")).alias("roads"),
        F.count("*").alias("lines"),
    )
    return g.select("segment", "roads", F.size("roads").cast("int").alias("n_roads"), "lines").where(F.col("n_roads") >= 2)


def reading_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trimmed segment (NULL as its own row): faults that keep readings out of the report.

    Copies of a reading are folded first, keeping how many rows each stood
    for; every count is then a plain sum over distinct readings.
    """
    raw = load_readings(spark, tables_dir)
    null_week = F.lit(False)
    for c in WEEK_SPEED_COLUMNS:
        null_week = null_week | F.col(c).isNull()
    # Copies of a reading have equal flags, so grouping by the id and its
    # flags folds them in a hash aggregate while counting the copies.
    flags = raw.select(
        "reading_id",
        trim_key("segment").alias("segment"),
        parse_observed_time("observed_text").isNull().alias("bad_time"),
        F.col("speed_pct").isNull().alias("null_pct"),
        null_week.alias("null_baseline"),
        (F.col("segment") != trim_key("segment")).alias("padded"),
    )
    per_reading = flags.groupBy(*flags.columns).agg(F.count("*").alias("copies"))
    agg = per_reading.groupBy("segment").agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("distinct_readings"),
        F.count_if("bad_time").alias("bad_time"),
        F.count_if("null_pct").alias("null_pct"),
        F.count_if("null_baseline").alias("null_baseline"),
        F.count_if(F.coalesce(F.col("padded"), F.lit(False))).alias("padded"),
    )
    out = with_known_flag(agg, load_lookup(spark, tables_dir))
    return out.select("segment", "rows", "distinct_readings", "bad_time", "null_pct", "null_baseline", "padded", "known")


def reading_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct row of the readings table (all columns compared, NULL equal to NULL)."""
    return load_readings(spark, tables_dir).distinct()


def with_rejection(readings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check, or NULL for a row that can feed the report."""
    flags = known_segments(lookup).withColumn("_known", F.lit(True))
    df = readings.withColumn("_key", trim_key("segment"))
    df = df.join(bounded_side(flags.withColumnRenamed("segment", "_key")), "_key", "left")
    reason = (
        F.when(F.col("segment").isNull(), F.lit(REASONS[0]))
        .when(F.col("_known").isNull(), F.lit(REASONS[1]))
        .when(parse_observed_time("observed_text").isNull(), F.lit(REASONS[2]))
        .when(F.col("speed_pct").isNull(), F.lit(REASONS[3]))
    )
    return df.withColumn("reason", reason).drop("_key", "_known")


def quarantine(readings: DataFrame, lookup: DataFrame, out_dir: str) -> dict[str, int]:
    """Write each reading, unchanged, below ``<out_dir>/outcome=clean`` or the folder of its first failed check.

    One pass over the readings writes all of them, and a filter on ``outcome`` reads only the folders that it
    names.  An earlier table is replaced.  Returns the number of rows per reason.
    """
    outcome = F.coalesce("reason", F.lit(CLEAN)).alias("outcome")
    checked = with_rejection(readings, lookup).select(*readings.columns, outcome)
    checked.write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    counts = rejected_readings(readings.sparkSession, out_dir).groupBy("reason").count().collect()
    return {r["reason"]: r["count"] for r in counts}


def rejected_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The readings that :func:`quarantine` set aside, with their ``reason``."""
    schema = T.StructType([*READINGS.fields, T.StructField("outcome", T.StringType())])
    written = spark.read.schema(schema).parquet(out_dir)
    return written.where(F.col("outcome") != CLEAN).withColumnRenamed("outcome", "reason")


def readings_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that cannot feed the report, each with the first reason that applies (read from the written table)."""
    out = job_dir(spark, "quarantine", fresh=True)
    quarantine(load_readings(spark, tables_dir), load_lookup(spark, tables_dir), out)
    return rejected_readings(spark, out).select("reading_id", "segment", "observed_text", "reason")


# --- DuckDB statements restating the results -------------------------------------------

UNKNOWN_SEGMENTS_SQL = f"""
SELECT {q.key()} AS segment, count(DISTINCT reading_id) AS readings, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM speed_readings
WHERE segment IS NOT NULL AND {q.key()} NOT IN (SELECT segment FROM segment_roads WHERE segment IS NOT NULL)
GROUP BY 1
"""

LOOKUP_CONFLICTS_SQL = """
SELECT segment, list_sort(list(DISTINCT road) FILTER (WHERE road IS NOT NULL)) AS roads,
       CAST(count(DISTINCT road) AS INTEGER) AS n_roads, count(*) AS lines
FROM segment_roads WHERE segment IS NOT NULL GROUP BY segment HAVING count(DISTINCT road) >= 2
"""

READING_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT {q.key()} AS k, * FROM speed_readings),
d AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY reading_id) = 1)
SELECT a.k AS segment, a.rows, b.distinct_readings, b.bad_time, b.null_pct, b.null_baseline, b.padded,
       coalesce(a.k IN (SELECT segment FROM segment_roads WHERE segment IS NOT NULL), false) AS known
FROM (SELECT k, count(*) AS rows FROM r GROUP BY k) a
JOIN (SELECT k, count(*) AS distinct_readings,
             count(*) FILTER (WHERE {q.observed_at()} IS NULL) AS bad_time,
             count(*) FILTER (WHERE speed_pct IS NULL) AS null_pct,
             count(*) FILTER (WHERE {q.baseline()} IS NULL) AS null_baseline,
             count(*) FILTER (WHERE segment <> k) AS padded
      FROM d GROUP BY k) b ON a.k IS NOT DISTINCT FROM b.k
"""

READING_DEDUP_SQL = "SELECT DISTINCT * FROM speed_readings"

READINGS_QUARANTINE_SQL = f"""
SELECT reading_id, segment, observed_text, CASE
  WHEN segment IS NULL THEN 'null_segment'
  WHEN {q.key()} NOT IN (SELECT segment FROM segment_roads WHERE segment IS NOT NULL) THEN 'unknown_segment'
  WHEN {q.observed_at()} IS NULL THEN 'bad_time'
  WHEN speed_pct IS NULL THEN 'null_pct' END AS reason
FROM speed_readings
WHERE segment IS NULL OR {q.key()} NOT IN (SELECT segment FROM segment_roads WHERE segment IS NOT NULL)
   OR {q.observed_at()} IS NULL OR speed_pct IS NULL
"""
