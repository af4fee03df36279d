"""Traffic volume jobs: typed counts, hourly totals, class shares, faults, and speed beside volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions import epoch_seconds, hour_start, parse_counted_time, parse_grouped_count, trim_key
from roadpulse.operators.lookup import segment_roads_pairs
from roadpulse.operators.readings import keyed, timed_segment_readings, with_observed_at
from roadpulse.operators.sequence import last_known, with_bucket
from roadpulse.operators.threshold import DEFAULT_THRESHOLD
from roadpulse.plans import sql_parts as q
from roadpulse.sources.tables import readings as load_readings
from roadpulse.sources.tables import segment_roads as load_lookup
from roadpulse.sources.tables import volume_counts as load_volumes

RAW = ("segment", "counted_text", "vehicle_class", "vehicle_count")


def typed_volumes(volumes: DataFrame) -> DataFrame:
    """Trimmed segment, parsed interval start and vehicle count of each volume line."""
    return volumes.select(
        trim_key("segment").alias("segment"),
        parse_counted_time("counted_text").alias("counted_at"),
        F.col("vehicle_class"),
        parse_grouped_count("vehicle_count").alias("vehicles"),
    )


def distinct_lines(volumes: DataFrame) -> DataFrame:
    """Volume lines identical in all four raw columns, once each."""
    return volumes.select(*RAW).distinct()


def hourly_vehicles(volumes: DataFrame) -> DataFrame:
    """Vehicles per trimmed segment and hour over all classes (lines with a readable interval)."""
    typed = typed_volumes(distinct_lines(volumes)).where(F.col("counted_at").isNotNull())
    return typed.groupBy("segment", hour_start("counted_at").alias("hour_start")).agg(
        F.sum("vehicles").alias("vehicles"))


def hourly_speed(readings: DataFrame) -> DataFrame:
    """Distinct readings per trimmed segment and hour, with their mean speed."""
    df = timed_segment_readings(readings, ["speed"])
    return df.groupBy("segment", hour_start("observed_at").alias("hour_start")).agg(
        F.count("*").alias("readings"), F.avg("speed").alias("mean_speed"))


def volume_counts_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each volume line with typed interval start and vehicle count."""
    return typed_volumes(load_volumes(spark, tables_dir))


def volume_hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles per segment, hour and class, with line and unreadable-count tallies."""
    typed = typed_volumes(distinct_lines(load_volumes(spark, tables_dir)))
    typed = typed.where(F.col("counted_at").isNotNull() & F.col("vehicle_class").isNotNull())
    return typed.groupBy("segment", hour_start("counted_at").alias("hour_start"), "vehicle_class").agg(
        F.coalesce(F.sum("vehicles"), F.lit(0)).cast("bigint").alias("vehicles"),
        F.count("*").alias("lines"),
        F.count_if(F.col("vehicles").isNull()).alias("unreadable"),
    )


def speed_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment and hour present in both inputs: vehicles counted beside mean speed measured."""
    vol = hourly_vehicles(load_volumes(spark, tables_dir))
    spd = hourly_speed(load_readings(spark, tables_dir))
    return vol.join(spd, ["segment", "hour_start"]).select("segment", "hour_start", "vehicles", "readings", "mean_speed")


def volume_class_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each vehicle class in a segment's counted traffic.

    The share window runs over the per-(segment, class) totals, at most a
    handful of rows per segment.
    """
    typed = typed_volumes(distinct_lines(load_volumes(spark, tables_dir)))
    typed = typed.where(F.col("vehicle_class").isNotNull() & F.col("vehicles").isNotNull())
    per_class = typed.groupBy("segment", "vehicle_class").agg(F.sum("vehicles").alias("vehicles"))
    total = F.sum("vehicles").over(Window.partitionBy("segment"))
    return per_class.select("segment", "vehicle_class", "vehicles",
                            F.when(total != 0, F.col("vehicles") / total).alias("share"))


def volume_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trimmed segment: lines, repeats, unreadable times and counts, missing classes, conflicts.

    Lines are first folded to distinct raw lines with their multiplicity, so
    every tally is a sum over that smaller table.
    """
    lines = load_volumes(spark, tables_dir).groupBy(*RAW).agg(F.count("*").alias("n"))
    lines = lines.withColumn("key", trim_key("segment"))
    bad_time = parse_counted_time("counted_text").isNull()
    unreadable = parse_grouped_count("vehicle_count").isNull()
    tallies = lines.groupBy("key").agg(
        F.sum("n").alias("lines"),
        (F.sum("n") - F.count("*")).alias("repeated"),
        F.sum(F.when(bad_time, F.col("n")).otherwise(0)).alias("bad_time"),
        F.sum(F.when(F.col("vehicle_class").isNull(), F.col("n")).otherwise(0)).alias("null_class"),
        F.sum(F.when(unreadable, F.col("n")).otherwise(0)).alias("unreadable_count"),
    )
    pairs = lines.groupBy("key", "counted_text", "vehicle_class").agg(
        F.count_distinct("vehicle_count").alias("texts"))
    conflicts = pairs.where(F.col("texts") >= 2).groupBy("key").agg(F.count("*").alias("conflicts"))
    out = tallies.join(conflicts, "key", "left")
    return out.select(
        F.col("key").alias("segment"), "lines", "repeated", "bad_time", "null_class", "unreadable_count",
        F.coalesce(F.col("conflicts"), F.lit(0)).alias("conflicts"),
    )


def road_volume_weighted_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per road and hour: mean segment speed weighted by the vehicles counted on each segment.

    Both inputs are reduced to one row per (segment, hour) before they are
    joined to each other and to the lookup.
    """
    vol = hourly_vehicles(load_volumes(spark, tables_dir)).where(F.col("vehicles") > 0)
    spd = hourly_speed(load_readings(spark, tables_dir).where(F.col("speed").isNotNull())).where(
        F.col("mean_speed").isNotNull())
    pairs = vol.join(spd, ["segment", "hour_start"]).join(segment_roads_pairs(load_lookup(spark, tables_dir)), "segment")
    agg = pairs.groupBy("road", "hour_start").agg(
        F.sum(F.col("vehicles") * F.col("mean_speed")).alias("vs"),
        F.sum("vehicles").alias("vehicles"),
        F.count_distinct("segment").alias("segments"),
    )
    return agg.select("road", "hour_start", (F.col("vs") / F.col("vehicles")).alias("weighted_speed"), "vehicles", "segments")


def speed_at_count_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each segment and counting interval: its vehicles, and the speed last measured when it began.

    An as-of join: readings and counts are stacked in time order and each
    count takes the latest reading before it, however old.  Copies of a
    reading change nothing in this, so no task gathers readings to drop them.
    """
    counts = typed_volumes(distinct_lines(load_volumes(spark, tables_dir))).where(F.col("counted_at").isNotNull())
    counts = counts.groupBy("segment", F.col("counted_at").alias("at")).agg(F.sum("vehicles").alias("vehicles"))
    readings = load_readings(spark, tables_dir).where(F.col("segment").isNotNull() & F.col("speed").isNotNull())
    measured = with_observed_at(keyed(readings, ["reading_id", "observed_text", "speed", "loaded_at"])).where(F.col("observed_at").isNotNull())
    offers = measured.select("segment", F.col("observed_at").alias("at"), F.lit(False).alias("counted"), "loaded_at", "reading_id",
                             F.struct("reading_id", "observed_at", "speed").alias("reading"))
    stacked = offers.unionByName(counts.withColumn("counted", F.lit(True)), allowMissingColumns=True)
    found = last_known(with_bucket(stacked, "at"), ["segment"], ["at", "counted", "loaded_at", "reading_id"], "reading", "last")
    return found.where("counted").select("segment", F.col("at").alias("counted_at"), "vehicles", "last.reading_id", "last.observed_at", "last.speed")


COUNT_SECONDS = 900
"""Length of a counting interval."""


def traffic_above_threshold(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per road: vehicles counted while their segment stood at or above the threshold, below it, or unknown.

    An interval meets the readings of the one or two quarter hours that it
    touches, so intervals may start at any minute.
    """
    lines = typed_volumes(distinct_lines(load_volumes(spark, tables_dir))).where("counted_at is not null and vehicles is not null")
    counts = lines.groupBy("segment", "counted_at").agg(F.sum("vehicles").alias("vehicles"))
    begin = epoch_seconds("counted_at")
    touched = F.array_distinct(F.array(*[F.floor((begin + s) / COUNT_SECONDS) for s in (0, COUNT_SECONDS - 1)]))
    spans = counts.select("segment", "counted_at", begin.alias("begin"), F.explode(touched).alias("quarter"))
    df = timed_segment_readings(load_readings(spark, tables_dir).where(F.col("speed_pct").isNotNull()), ["speed_pct"])
    df = df.select("segment", epoch_seconds("observed_at").alias("second"), "speed_pct").withColumn("quarter", F.floor(F.col("second") / COUNT_SECONDS))
    inside = (F.col("second") >= F.col("begin")) & (F.col("second") < F.col("begin") + COUNT_SECONDS)
    levels = df.join(spans, ["segment", "quarter"]).where(inside).groupBy("segment", "counted_at").agg(F.round(F.avg("speed_pct"), 6).alias("level"))
    per_segment = counts.join(levels, ["segment", "counted_at"], "left").groupBy("segment").agg(*_by_level(threshold))
    per_road = (per_segment.join(segment_roads_pairs(load_lookup(spark, tables_dir)).where(F.col("road").isNotNull()), "segment")
                .groupBy("road").agg(*[F.sum(c).alias(c) for c in ("vehicles", "above", "below", "unknown")]))
    known = F.col("above") + F.col("below")
    return per_road.withColumn("share_above", F.when(known > 0, F.col("above") / known))


def _by_level(threshold: float):
    level = F.col("level")
    kinds = {"vehicles": F.lit(True), "above": level >= threshold, "below": level < threshold, "unknown": level.isNull()}
    return [F.sum(F.when(test, F.col("vehicles")).otherwise(0)).alias(name) for name, test in kinds.items()]



# --- DuckDB statements restating the results -------------------------------------------

_TYPED = (
    f"(SELECT {q.key()} AS segment, {q.counted_at()} AS counted_at, vehicle_class, "
    f"{q.grouped_count('vehicle_count')} AS vehicles FROM (SELECT DISTINCT * FROM volume_counts))"
)

VOLUME_COUNTS_TYPED_SQL = f"""
SELECT {q.key()} AS segment, {q.counted_at()} AS counted_at, vehicle_class, {q.grouped_count('vehicle_count')} AS vehicles
FROM volume_counts
"""

VOLUME_HOURLY_TOTALS_SQL = f"""
SELECT segment, date_trunc('hour', counted_at) AS hour_start, vehicle_class,
       CAST(coalesce(sum(vehicles), 0) AS BIGINT) AS vehicles, count(*) AS lines,
       count(*) FILTER (WHERE vehicles IS NULL) AS unreadable
FROM {_TYPED} WHERE counted_at IS NOT NULL AND vehicle_class IS NOT NULL GROUP BY 1, 2, 3
"""

_HOURLY_SPEED = (
    f"(SELECT {q.key()} AS segment, date_trunc('hour', {q.observed_at()}) AS hour_start, count(*) AS readings, "
    f"avg(speed) AS mean_speed FROM {q.DEDUP} WHERE segment IS NOT NULL AND {q.observed_at()} IS NOT NULL GROUP BY 1, 2)"
)

SPEED_VOLUME_HOURLY_SQL = f"""
SELECT v.segment, v.hour_start, CAST(v.vehicles AS BIGINT) AS vehicles, s.readings, s.mean_speed
FROM (SELECT segment, date_trunc('hour', counted_at) AS hour_start, sum(vehicles) AS vehicles
      FROM {_TYPED} WHERE counted_at IS NOT NULL GROUP BY 1, 2) v
JOIN {_HOURLY_SPEED} s USING (segment, hour_start)
"""

VOLUME_CLASS_SHARES_SQL = f"""
WITH c AS (
  SELECT segment, vehicle_class, CAST(sum(vehicles) AS BIGINT) AS vehicles FROM {_TYPED}
  WHERE vehicle_class IS NOT NULL AND vehicles IS NOT NULL GROUP BY 1, 2
)
SELECT segment, vehicle_class, vehicles,
       CASE WHEN sum(vehicles) OVER (PARTITION BY segment) <> 0
            THEN vehicles / sum(vehicles) OVER (PARTITION BY segment) END AS share
FROM c
"""

VOLUME_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT {q.key()} AS k, * FROM volume_counts),
c AS (
  SELECT k, count(*) AS n FROM (
    SELECT k, counted_text, vehicle_class FROM r GROUP BY k, counted_text, vehicle_class
    HAVING count(DISTINCT vehicle_count) >= 2) GROUP BY k
)
SELECT r.k AS segment, count(*) AS lines,
       count(*) - count(DISTINCT struct_pack(s := r.segment, t := r.counted_text, v := r.vehicle_class, n := r.vehicle_count)) AS repeated,
       count(*) FILTER (WHERE {q.counted_at('r.counted_text')} IS NULL) AS bad_time,
       count(*) FILTER (WHERE r.vehicle_class IS NULL) AS null_class,
       count(*) FILTER (WHERE {q.grouped_count('r.vehicle_count')} IS NULL) AS unreadable_count,
       coalesce(any_value(c.n), 0) AS conflicts
FROM r LEFT JOIN c ON c.k = r.k GROUP BY r.k
"""

ROAD_VOLUME_WEIGHTED_SPEED_SQL = f"""
WITH v AS (SELECT segment, date_trunc('hour', counted_at) AS hour_start, sum(vehicles) AS v
           FROM {_TYPED} WHERE counted_at IS NOT NULL GROUP BY 1, 2),
s AS (SELECT {q.key()} AS segment, date_trunc('hour', {q.observed_at()}) AS hour_start, avg(speed) AS s
      FROM {q.DEDUP} WHERE segment IS NOT NULL AND {q.observed_at()} IS NOT NULL AND speed IS NOT NULL GROUP BY 1, 2),
p AS (SELECT * FROM v JOIN s USING (segment, hour_start) WHERE v > 0 AND s IS NOT NULL)
SELECT l.road, p.hour_start, sum(p.v * p.s) / sum(p.v) AS weighted_speed, CAST(sum(p.v) AS BIGINT) AS vehicles,
       count(DISTINCT p.segment) AS segments
FROM p JOIN (SELECT DISTINCT segment, road FROM segment_roads) l USING (segment) GROUP BY 1, 2
"""

SPEED_AT_COUNT_TIME_SQL = f"""
WITH counts AS (
  SELECT {q.key()} AS segment, {q.counted_at()} AS counted_at, CAST(sum({q.grouped_count('vehicle_count')}) AS BIGINT) AS vehicles
  FROM (SELECT DISTINCT segment, counted_text, vehicle_class, vehicle_count FROM volume_counts)
  WHERE {q.counted_at()} IS NOT NULL GROUP BY 1, 2),
measured AS (
  SELECT {q.key()} AS segment, {q.observed_at()} AS observed_at, reading_id, speed FROM {q.DEDUP} WHERE speed IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {q.key()}, {q.observed_at()} ORDER BY loaded_at DESC, reading_id DESC) = 1)
SELECT c.segment, c.counted_at, c.vehicles, m.reading_id, m.observed_at, m.speed
FROM counts c ASOF LEFT JOIN (SELECT * FROM measured WHERE observed_at IS NOT NULL) m ON c.segment = m.segment AND c.counted_at >= m.observed_at
"""

TRAFFIC_ABOVE_THRESHOLD_SQL = f"""
WITH counts AS (
  SELECT {q.key()} AS segment, {q.counted_at()} AS counted_at, {q.grouped_count('vehicle_count')} AS vehicles
  FROM (SELECT DISTINCT segment, counted_text, vehicle_class, vehicle_count FROM volume_counts)),
r AS (SELECT {q.key()} AS segment, {q.observed_at()} AS observed_at, speed_pct FROM {q.DEDUP} WHERE speed_pct IS NOT NULL),
levels AS (
  SELECT c.segment, c.counted_at, round(avg(speed_pct), 6) AS level FROM (SELECT DISTINCT segment, counted_at FROM counts) c
  JOIN r ON r.segment = c.segment AND r.observed_at >= c.counted_at AND r.observed_at < c.counted_at + INTERVAL 15 MINUTES GROUP BY 1, 2),
placed AS (
  SELECT road, vehicles, level FROM counts c JOIN (SELECT DISTINCT segment, road FROM segment_roads WHERE road IS NOT NULL) USING (segment)
  LEFT JOIN levels l ON l.segment = c.segment AND l.counted_at = c.counted_at WHERE c.counted_at IS NOT NULL AND vehicles IS NOT NULL)
SELECT road, CAST(sum(vehicles) AS BIGINT) AS vehicles, CAST(coalesce(sum(vehicles) FILTER (level >= 50), 0) AS BIGINT) AS above,
       CAST(coalesce(sum(vehicles) FILTER (level < 50), 0) AS BIGINT) AS below, CAST(coalesce(sum(vehicles) FILTER (level IS NULL), 0) AS BIGINT) AS unknown,
       sum(vehicles) FILTER (level >= 50) / nullif(sum(vehicles) FILTER (level IS NOT NULL), 0) AS share_above
FROM placed GROUP BY 1
"""
