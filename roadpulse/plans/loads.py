"""Loading readings: a full columnar snapshot, and incremental merges into a curated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions import day_of, wall_clock
from roadpulse.plans import sql_parts as q
from roadpulse.plans.profiles import curated_readings
from roadpulse.schemas import READINGS
from roadpulse.session import job_dir, materialize
from roadpulse.sources.jdbc import scan_jdbc
from roadpulse.sources.tables import read_if_there
from roadpulse.sources.tables import readings as load_readings

STATE = T.StructType([
    T.StructField("load_day", T.DateType()),
    T.StructField("rows", T.LongType()),
    T.StructField("last_loaded_at", T.TimestampNTZType()),
    T.StructField("merge", T.LongType()),
])
"""What a merge notes for each load day it found changed: its rows so far and their highest load time."""


def write_snapshot(source: DataFrame, path: str) -> DataFrame:
    """Store ``source`` as a Parquet table with the declared readings schema, replacing the previous one.

    Nothing is parsed or trimmed; columns are only cast to their declared
    types.  Returns the snapshot read back.
    """
    typed = source.select(*[F.col(f.name).cast(f.dataType) for f in READINGS.fields])
    typed.write.mode("overwrite").parquet(path)
    return source.sparkSession.read.schema(READINGS).parquet(path)


def snapshot_from_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    user: str,
    password: str,
    driver: str,
    path: str,
    num_partitions: int = 64,
) -> DataFrame:
    """Read a readings table over JDBC in parallel ranges of ``reading_id`` and snapshot it.

    The key range comes from one small ``min``/``max`` query; every row is
    read once whatever the ranges, since rows beyond the bounds fall into
    the outermost ranges.
    """
    bounds = (
        spark.read.format("jdbc").option("url", url).option("user", user).option("password", password)
        .option("driver", driver)
        .option("query", f"SELECT MIN(reading_id) AS lo, MAX(reading_id) AS hi FROM {table}")
        .load().first()
    )
    lo, hi = (bounds[0], bounds[1]) if bounds else (None, None)
    src = scan_jdbc(spark, url, table, user, password, driver,
                    lower_bound=lo, upper_bound=hi if hi is None or lo is None or hi > lo else lo + 1,
                    num_partitions=num_partitions)
    return write_snapshot(src, path)


def readings_snapshot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot the readings table as a columnar table with the declared schema, and read it back."""
    return write_snapshot(load_readings(spark, tables_dir), f"{job_dir(spark, 'snapshot')}/speed_readings")


# --- incremental merge ----------------------------------------------------------------

def merged_loads(spark: SparkSession, root: str) -> DataFrame:
    """Rows and highest load time of each load day, as of the last merge that found the day changed."""
    state = read_if_there(spark, f"{root}/_state", STATE)
    state = spark.createDataFrame([], STATE) if state is None else state
    last = F.max_by(F.struct("rows", "last_loaded_at", "merge"), "merge").alias("last")
    return state.groupBy("load_day").agg(last).select("load_day", "last.*")


def pending_loads(source: DataFrame, merged: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Source rows still to be merged, and the new state of the load days that hold them.

    These are the rows loaded after the highest load time merged, and all rows of the load days that have gained
    (or lost) rows up to that time: rows can turn up late under an old load time.  To tell, the source's load times
    are counted by day, which reads that one column.  The rows themselves are then picked by ranges of load
    times, so a scan skips the files and row groups of unchanged days.
    """
    mark = merged.agg(F.max("last_loaded_at")).first()[0]
    new = F.coalesce(F.col("loaded_at") > wall_clock(mark), F.lit(False))
    found = source.groupBy(F.to_date("loaded_at").alias("day")).agg(
        F.count("*").alias("rows"), F.count_if(~new).alias("old_rows"), F.max("loaded_at").alias("last_loaded_at"))
    before = merged.select("load_day", F.col("rows").alias("merged_rows"))
    changed = found.join(before, F.col("day").eqNullSafe(F.col("load_day")), "left").where(
        ~F.col("rows").eqNullSafe(F.col("merged_rows")))
    # One row for each calendar day that has changed.
    days = changed.select("day", "rows", "last_loaded_at", (F.col("old_rows") != F.coalesce("merged_rows", F.lit(0))).alias("again")).collect()
    if mark is None or not days:
        return source if days else source.limit(0), days
    wanted = F.col("loaded_at") > wall_clock(mark)
    for day in (d.day for d in days if d.again):
        start = F.lit(day).cast("timestamp_ntz")
        of_day = (F.col("loaded_at") >= start) & (F.col("loaded_at") < start + F.expr("INTERVAL 1 DAY"))
        wanted |= F.col("loaded_at").isNull() if day is None else of_day
    return source.where(wanted), days


def upsert_readings(batch: DataFrame, root: str) -> int:
    """Upsert raw readings into the curated table at ``<root>/table``; returns the number of rows written.

    The curated table keeps one row per (segment, observed_at): the reading
    loaded last, ties by highest reading_id.  It is partitioned by
    observation day; a batch rewrites only the days it touches, however old,
    in files of even size.  The merged days are checkpointed before the
    overwrite, so the write never reads the files it replaces, and merging
    the same rows twice gives the same table.
    """
    spark = batch.sparkSession
    table = f"{root}/table"
    incoming = curated_readings(batch).withColumn("day", day_of("observed_at"))
    # One value for each calendar day touched: as literals they prune the table to those folders.
    days = [r[0] for r in incoming.select("day").distinct().collect()]
    if not days:
        return 0
    # Rows that have reached the source since then may bring other days, whose folders are not read here.
    incoming = incoming.where(F.col("day").isin(days))
    existing = read_if_there(spark, table, incoming.schema)
    if existing is not None:
        incoming = incoming.unionByName(existing.where(F.col("day").isin(days)))
    order = F.struct("loaded_at", "reading_id")
    winners = materialize(incoming.groupBy("segment", "observed_at", "day").agg(
        F.max_by(F.struct("reading_id", "speed", "speed_pct", "loaded_at"), order).alias("w")
    ).select("segment", "observed_at", "w.reading_id", "w.speed", "w.speed_pct", "w.loaded_at", "day"))
    (winners.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table))
    return winners.count()


def merge_new_loads(source: DataFrame, root: str) -> int:
    """Merge what ``source`` has gained since the last merge into the curated table; returns the rows written.

    The highest load time merged is noted last, with the rows of each load day.  A restart resumes after it; a crash
    before that, or a lost ``_state``, only means that rows are merged again, which changes nothing.
    """
    spark = source.sparkSession
    merged = merged_loads(spark, root)
    batch, days = pending_loads(source, merged)
    if not days:
        return 0
    written = upsert_readings(batch, root)
    number = (merged.agg(F.max("merge")).first()[0] or 0) + 1
    state = spark.createDataFrame([(d.day, d.rows, d.last_loaded_at, number) for d in days], STATE)
    state.coalesce(1).write.mode("append").parquet(f"{root}/_state")
    return written


def read_curated(spark: SparkSession, root: str) -> DataFrame:
    """The curated table: one current row per segment and observation time."""
    return spark.read.parquet(f"{root}/table").select(
        "segment", "observed_at", "reading_id", "speed", "speed_pct", "loaded_at")


# --- DuckDB statements restating the results -------------------------------------------

INCREMENTAL_READINGS_MERGE_SQL = f"""
SELECT segment, observed_at, reading_id, speed, speed_pct, loaded_at FROM (
  SELECT {q.key()} AS segment, {q.observed_at()} AS observed_at, reading_id, speed, speed_pct, loaded_at,
         row_number() OVER (PARTITION BY {q.key()}, {q.observed_at()} ORDER BY loaded_at DESC, reading_id DESC) AS rn
  FROM speed_readings WHERE segment IS NOT NULL AND {q.observed_at()} IS NOT NULL
) WHERE rn = 1
"""

READINGS_SNAPSHOT_LOAD_SQL = "SELECT * FROM speed_readings"
