"""Jobs over each segment's readings in time order: positions, rolling means, gaps,
crossings, episodes at or above the threshold, and a gap-filled five-minute series.

All of them partition by (segment, time bucket) through
``roadpulse.operators.sequence``; no task ever holds a whole segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import epoch_seconds, minutes_between, parse_observed_time
from roadpulse.operators.lookup import only_known
from roadpulse.operators.readings import current_per_slot, distinct_readings, keyed, timed_segment_readings
from roadpulse.operators.sequence import (
    next_row,
    number_rows,
    previous_row,
    range_window,
    running_sum,
    with_bucket,
)
from roadpulse.operators.threshold import DEFAULT_THRESHOLD
from roadpulse.plans import sql_parts as q
from roadpulse.session import materialize
from roadpulse.sources.tables import readings as load_readings
from roadpulse.sources.tables import segment_roads as load_lookup

EPISODE_GAP_SECONDS = 600
"""Successive readings more than 10 minutes apart never share an episode."""


def segment_reading_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each distinct reading within its segment: by time (no time last), then id."""
    df = keyed(load_readings(spark, tables_dir).where(F.col("segment").isNotNull()), ["reading_id", "observed_text"])
    df = distinct_readings(df.withColumn("observed_at", parse_observed_time("observed_text")).drop("observed_text"))
    df = with_bucket(df, "observed_at", id_col="reading_id")
    out = number_rows(df, ["segment"], [F.col("observed_at").asc_nulls_last(), F.col("reading_id").asc()])
    return out.select("reading_id", "segment", "observed_at", "seq")


def rolling_means(timed: DataFrame, minutes: int = 30) -> DataFrame:
    """Add count and mean speed percentage of the segment's readings over the preceding ``minutes``, itself included.

    Readings are summed per segment and second first, so a window holds at most one row for each second,
    however many readings a busy segment has.
    """
    slots = timed.groupBy("segment", "observed_at").agg(
        F.count("*").alias("n"), F.sum("speed_pct").alias("total"), F.count("speed_pct").alias("with_pct"))
    slots = range_window(slots, ["segment"], "observed_at", minutes * 60, {
        "window_readings": F.sum("n"),
        "window_total": F.sum("total"),
        "window_with_pct": F.sum("with_pct"),
    }).select("segment", "observed_at", "window_readings",
              F.try_divide("window_total", "window_with_pct").alias("window_mean_pct"))
    return timed.join(slots, ["segment", "observed_at"])


def rolling_mean_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading: the segment's readings and mean speed percentage over the preceding 30 minutes."""
    out = rolling_means(timed_segment_readings(load_readings(spark, tables_dir), ["speed_pct"]))
    return out.select("reading_id", "segment", "observed_at", "window_readings", "window_mean_pct")


def sample_gaps(spark: SparkSession, tables_dir: str, min_minutes: float = 15.0) -> DataFrame:
    """Silences longer than 15 minutes between a segment's successive observation times."""
    df = keyed(load_readings(spark, tables_dir).where(F.col("segment").isNotNull()), ["observed_text"])
    df = df.select("segment", parse_observed_time("observed_text").alias("observed_at")).where(
        F.col("observed_at").isNotNull()).distinct()
    df = previous_row(with_bucket(df, "observed_at"), ["segment"], ["observed_at"], ["observed_at"])
    gap = minutes_between("prev_observed_at", "observed_at")
    return df.where(F.col("prev_observed_at").isNotNull() & (gap > min_minutes)).select(
        "segment", F.col("prev_observed_at").alias("gap_start"), F.col("observed_at").alias("gap_end"),
        gap.alias("gap_min"))


def series(readings: DataFrame, lookup: DataFrame) -> DataFrame:
    """The series episodes are found in: per known segment one reading per time, latest load winning."""
    df = keyed(readings.where(F.col("segment").isNotNull() & F.col("speed_pct").isNotNull()),
               ["reading_id", "observed_text", "speed_pct", "loaded_at"])
    df = df.withColumn("observed_at", parse_observed_time("observed_text")).where(F.col("observed_at").isNotNull())
    df = only_known(df.drop("observed_text"), lookup)
    return current_per_slot(df).select("segment", "observed_at", "speed_pct")


def threshold_crossings(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Series readings at or above the threshold whose previous reading was below it."""
    s = with_bucket(series(load_readings(spark, tables_dir), load_lookup(spark, tables_dir)), "observed_at")
    s = previous_row(s, ["segment"], ["observed_at"], ["observed_at", "speed_pct"])
    hit = (F.col("speed_pct") >= threshold) & (F.col("prev_speed_pct") < threshold)
    return s.where(hit).select("segment", "observed_at", "speed_pct",
                               F.col("prev_observed_at"), F.col("prev_speed_pct").alias("prev_pct"))


def episodes(readings: DataFrame, lookup: DataFrame, threshold: float = DEFAULT_THRESHOLD,
             gap_seconds: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """Maximal runs of successive series readings at or above the threshold, each within the gap of the last.

    A qualifying reading opens an episode when the reading before it is
    missing, below the threshold, or too far back; a running count of
    openings numbers the episodes, which are then plain group keys.
    """
    s = with_bucket(series(readings, lookup), "observed_at")
    s = previous_row(s, ["segment"], ["observed_at"], ["observed_at", "speed_pct"])
    qual = materialize(s.where(F.col("speed_pct") >= threshold))
    opens = (
        F.col("prev_observed_at").isNull()
        | (F.col("prev_speed_pct") < threshold)
        | ((epoch_seconds("observed_at") - epoch_seconds("prev_observed_at")) > gap_seconds)
    )
    qual = qual.withColumn("_open", F.when(opens, 1).otherwise(0))
    qual = running_sum(qual, ["segment"], [F.col("observed_at")], "_open", name="episode_no")
    g = qual.groupBy("segment", "episode_no").agg(
        F.min("observed_at").alias("episode_start"),
        F.max("observed_at").alias("episode_end"),
        F.count("*").alias("readings"),
    )
    return g.select("segment", "episode_start", "episode_end", "readings",
                    minutes_between("episode_start", "episode_end").alias("duration_min"))


def above_threshold_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken stretches of a segment's successive readings at or above 50 percent."""
    return episodes(load_readings(spark, tables_dir), load_lookup(spark, tables_dir))


def segment_episode_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment: number of episodes, their total and longest length, and the first start."""
    e = episodes(load_readings(spark, tables_dir), load_lookup(spark, tables_dir))
    return e.groupBy("segment").agg(
        F.count("*").alias("episodes"),
        F.sum("duration_min").alias("total_min"),
        F.max("duration_min").alias("longest_min"),
        F.min("episode_start").alias("first_start"),
    )


def five_minute_gap_fill(spark: SparkSession, tables_dir: str, step_minutes: int = 5) -> DataFrame:
    """Every five-minute slot of each segment from its first to its last reading on the grid.

    Slots without a reading are filled by linear interpolation in time
    between the nearest kept slots before and after.  Each kept slot
    generates the missing slots up to the next kept one, so the output is
    produced in parallel, one gap at a time.
    """
    step = step_minutes * 60
    df = keyed(load_readings(spark, tables_dir).where(F.col("segment").isNotNull() & F.col("speed_pct").isNotNull()),
               ["reading_id", "observed_text", "speed_pct", "loaded_at"])
    df = df.withColumn("slot_at", parse_observed_time("observed_text")).where(
        F.col("slot_at").isNotNull() & (epoch_seconds("slot_at") % step == 0))
    kept = current_per_slot(df.drop("observed_text"), keys=("segment", "slot_at")).select("segment", "slot_at", "speed_pct")
    kept = materialize(next_row(with_bucket(kept, "slot_at"), ["segment"], ["slot_at"], ["slot_at", "speed_pct"]))
    t0, t1 = epoch_seconds("slot_at"), epoch_seconds("next_slot_at")
    filled = kept.where(F.col("next_slot_at").isNotNull() & ((t1 - t0) > step)).select(
        "segment", "slot_at", "speed_pct", "next_slot_at", "next_speed_pct",
        F.explode(F.sequence(F.lit(1), ((t1 - t0) / step - 1).cast("int"))).alias("_k"),
    )
    frac = (F.col("_k") * step) / (t1 - t0).cast("double")
    filled = filled.select(
        "segment",
        (F.col("slot_at") + F.make_interval(mins=F.col("_k") * step_minutes)).alias("slot_at"),
        (F.col("speed_pct") + (F.col("next_speed_pct") - F.col("speed_pct")) * frac).alias("speed_pct"),
        F.lit(True).alias("filled"),
    )
    return kept.select("segment", "slot_at", "speed_pct", F.lit(False).alias("filled")).unionByName(filled)


# --- DuckDB statements restating the results -------------------------------------------

SEGMENT_READING_SEQUENCE_SQL = f"""
SELECT reading_id, segment, observed_at,
       row_number() OVER (PARTITION BY segment ORDER BY observed_at ASC NULLS LAST, reading_id) AS seq
FROM (SELECT reading_id, {q.key()} AS segment, {q.observed_at()} AS observed_at FROM {q.DEDUP} WHERE segment IS NOT NULL)
"""

_TIMED = (
    f"(SELECT reading_id, {q.key()} AS segment, {q.observed_at()} AS observed_at, speed_pct FROM {q.DEDUP} "
    f"WHERE segment IS NOT NULL AND {q.observed_at()} IS NOT NULL)"
)

ROLLING_MEAN_PCT_SQL = f"""
SELECT reading_id, segment, observed_at,
       count(*) OVER w AS window_readings, avg(speed_pct) OVER w AS window_mean_pct
FROM {_TIMED}
WINDOW w AS (PARTITION BY segment ORDER BY observed_at RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND CURRENT ROW)
"""

SAMPLE_GAPS_SQL = f"""
SELECT segment, p AS gap_start, observed_at AS gap_end, {q.minutes('p', 'observed_at')} AS gap_min FROM (
  SELECT segment, observed_at, lag(observed_at) OVER (PARTITION BY segment ORDER BY observed_at) AS p
  FROM (SELECT DISTINCT {q.key()} AS segment, {q.observed_at()} AS observed_at FROM speed_readings
        WHERE segment IS NOT NULL AND {q.observed_at()} IS NOT NULL)
) WHERE p IS NOT NULL AND {q.minutes('p', 'observed_at')} > 15
"""

_SERIES = f"""
(SELECT segment, observed_at, speed_pct FROM (
  SELECT {q.key()} AS segment, {q.observed_at()} AS observed_at, speed_pct,
         row_number() OVER (PARTITION BY {q.key()}, {q.observed_at()} ORDER BY loaded_at DESC, reading_id DESC) AS rn
  FROM speed_readings
  WHERE segment IS NOT NULL AND speed_pct IS NOT NULL AND {q.observed_at()} IS NOT NULL
    AND {q.key()} IN (SELECT segment FROM segment_roads WHERE segment IS NOT NULL)
) WHERE rn = 1)
"""

THRESHOLD_CROSSINGS_SQL = f"""
SELECT segment, observed_at, speed_pct, prev_observed_at, prev_pct FROM (
  SELECT *, lag(observed_at) OVER w AS prev_observed_at, lag(speed_pct) OVER w AS prev_pct
  FROM {_SERIES} WINDOW w AS (PARTITION BY segment ORDER BY observed_at)
) WHERE speed_pct >= 50 AND prev_pct < 50
"""

_EPISODES = f"""
(SELECT segment, min(observed_at) AS episode_start, max(observed_at) AS episode_end, count(*) AS readings,
        {q.minutes('min(observed_at)', 'max(observed_at)')} AS duration_min
 FROM (
   SELECT *, sum(o) OVER (PARTITION BY segment ORDER BY observed_at ROWS UNBOUNDED PRECEDING) AS ep FROM (
     SELECT *, CASE WHEN p_at IS NULL OR p_pct < 50 OR epoch(observed_at) - epoch(p_at) > 600 THEN 1 ELSE 0 END AS o
     FROM (SELECT *, lag(observed_at) OVER w AS p_at, lag(speed_pct) OVER w AS p_pct
           FROM {_SERIES} WINDOW w AS (PARTITION BY segment ORDER BY observed_at))
     WHERE speed_pct >= 50)
 ) GROUP BY segment, ep)
"""

ABOVE_THRESHOLD_EPISODES_SQL = f"SELECT * FROM {_EPISODES}"

SEGMENT_EPISODE_SUMMARY_SQL = f"""
SELECT segment, count(*) AS episodes, sum(duration_min) AS total_min, max(duration_min) AS longest_min,
       min(episode_start) AS first_start
FROM {_EPISODES} GROUP BY segment
"""

FIVE_MINUTE_GAP_FILL_SQL = f"""
WITH k AS (
  SELECT segment, slot_at, speed_pct FROM (
    SELECT {q.key()} AS segment, {q.observed_at()} AS slot_at, speed_pct,
           row_number() OVER (PARTITION BY {q.key()}, {q.observed_at()} ORDER BY loaded_at DESC, reading_id DESC) AS rn
    FROM speed_readings
    WHERE segment IS NOT NULL AND speed_pct IS NOT NULL AND {q.observed_at()} IS NOT NULL
      AND epoch({q.observed_at()}) % 300 = 0
  ) WHERE rn = 1
), n AS (
  SELECT *, lead(slot_at) OVER w AS n_at, lead(speed_pct) OVER w AS n_pct
  FROM k WINDOW w AS (PARTITION BY segment ORDER BY slot_at)
)
SELECT segment, slot_at, speed_pct, false AS filled FROM k
UNION ALL
SELECT segment, slot_at + to_minutes(CAST(g * 5 AS BIGINT)) AS slot_at,
       speed_pct + (n_pct - speed_pct) * ((g * 300) / (epoch(n_at) - epoch(slot_at))) AS speed_pct, true AS filled
FROM n, range(1, CAST((epoch(n_at) - epoch(slot_at)) / 300 AS BIGINT)) r(g)
WHERE n_at IS NOT NULL AND epoch(n_at) - epoch(slot_at) > 300
"""
