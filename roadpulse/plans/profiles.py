"""Per-segment and per-road profiles of the readings: by hour, day, week and band.

Every job counts a reading once however often it was loaded (copies share a
``reading_id``), while re-deliveries under a new ``reading_id`` count as
readings of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions import day_of, minutes_between, parse_observed_time
from roadpulse.operators.lookup import only_known, segment_roads_pairs
from roadpulse.operators.readings import (
    current_per_slot,
    distinct_readings,
    keyed,
    timed_segment_readings,
    with_baseline,
    with_observed_at,
)
from roadpulse.operators.threshold import above
from roadpulse.plans import sql_parts as q
from roadpulse.schemas import WEEK_SPEED_COLUMNS, WEEKS
from roadpulse.sources.tables import readings as load_readings
from roadpulse.sources.tables import segment_roads as load_lookup


def _share(hit: str, base: str):
    return F.when(F.col(base) > 0, F.col(hit) / F.col(base))


def segment_pct_histogram(spark: SparkSession, tables_dir: str, width: int = 10) -> DataFrame:
    """Readings per segment and ``width``-point band of speed percentage (50 falls in band 50)."""
    df = keyed(load_readings(spark, tables_dir).where(F.col("segment").isNotNull() & F.col("speed_pct").isNotNull()),
               ["reading_id", "speed_pct"])
    df = distinct_readings(df).withColumn("band", (F.floor(F.col("speed_pct") / width) * width).cast("int"))
    return df.groupBy("segment", "band").agg(F.count("*").alias("readings"))


def segment_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment and hour of day: readings, mean speed, mean percentage, share at or above 50."""
    df = timed_segment_readings(load_readings(spark, tables_dir), ["speed", "speed_pct"])
    agg = df.groupBy("segment", F.hour("observed_at").alias("hour")).agg(
        F.count("*").alias("readings"),
        F.avg("speed").alias("mean_speed"),
        F.avg("speed_pct").alias("mean_pct"),
        F.count("speed_pct").alias("_pct_n"),
        F.count_if(above()).alias("_above"),
    )
    return agg.select("segment", "hour", "readings", "mean_speed", "mean_pct",
                      _share("_above", "_pct_n").alias("share_above"))


def road_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per road and hour of day: readings, segments and means over its known segments.

    Readings are summed per (segment, hour) before they meet the lookup, so
    the join handles one row per segment and hour, not one per reading.
    """
    lookup = load_lookup(spark, tables_dir)
    df = only_known(timed_segment_readings(load_readings(spark, tables_dir), ["speed", "speed_pct"]), lookup)
    per_segment = df.groupBy("segment", F.hour("observed_at").alias("hour")).agg(
        F.count("*").alias("n"),
        F.sum("speed").alias("speed_sum"),
        F.count("speed").alias("speed_n"),
        F.sum("speed_pct").alias("pct_sum"),
        F.count("speed_pct").alias("pct_n"),
    )
    per_road = per_segment.join(segment_roads_pairs(lookup), "segment").groupBy("road", "hour").agg(
        F.sum("n").alias("readings"),
        F.count("segment").alias("segments"),
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("speed_n").alias("speed_n"),
        F.sum("pct_sum").alias("pct_sum"),
        F.sum("pct_n").alias("pct_n"),
    )
    return per_road.select(
        "road", "hour", "readings", "segments",
        (F.col("speed_sum") / F.when(F.col("speed_n") > 0, F.col("speed_n"))).alias("mean_speed"),
        (F.col("pct_sum") / F.when(F.col("pct_n") > 0, F.col("pct_n"))).alias("mean_pct"),
    )


def hour_of_day_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per segment with its mean speed percentage in each hour, ``h00`` to ``h23``.

    The hour values are given, so the pivot plans as 24 conditional averages
    in one aggregate, without a job to discover them.
    """
    df = timed_segment_readings(load_readings(spark, tables_dir), ["speed_pct"])
    df = df.withColumn("hour_of_day", F.hour("observed_at"))
    wide = df.groupBy("segment").pivot("hour_of_day", list(range(24))).agg(F.avg("speed_pct"))
    return wide.select("segment", *[F.col(str(h)).alias(f"h{h:02d}") for h in range(24)])


def segment_peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment, its hours of day ranked from the lowest mean speed percentage upwards.

    Means are compared after rounding to six decimals; of equal ones the earlier hour comes first.
    """
    df = timed_segment_readings(load_readings(spark, tables_dir).where(F.col("speed_pct").isNotNull()), ["speed_pct"])
    means = df.groupBy("segment", F.hour("observed_at").alias("hour")).agg(F.avg("speed_pct").alias("mean_pct"))
    slowest = Window.partitionBy("segment").orderBy(F.round("mean_pct", 6), "hour")
    return means.select("segment", F.row_number().over(slowest).alias("rank"), "hour", "mean_pct")


def segment_weekly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment, mean current speed (week 0) and mean speed of each previous week 1 to 12.

    Aggregated wide (one row per segment), then unpivoted, so the exchange
    carries one row per segment per task rather than thirteen per reading.
    """
    df = keyed(load_readings(spark, tables_dir).where(F.col("segment").isNotNull()),
               ["reading_id", "speed", *WEEK_SPEED_COLUMNS])
    cols = ["speed", *WEEK_SPEED_COLUMNS]
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"n_{c}"), F.avg(c).alias(f"m_{c}")]
    wide = distinct_readings(df).groupBy("segment").agg(*aggs)
    weeks = F.explode(F.array(*[
        F.struct(F.lit(i).alias("week"), F.col(f"n_{c}").alias("readings"), F.col(f"m_{c}").alias("mean_speed"))
        for i, c in enumerate(cols)
    ])).alias("w")
    return wide.select("segment", weeks).select("segment", "w.*")


def weekly_history_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading and week 1 to 12: the week's parsed time label and speed.

    Labels are parsed before copies are dropped: a time takes a quarter of
    the memory of its text there.
    """
    df = keyed(load_readings(spark, tables_dir), ["reading_id", *[f"week_time_{i}" for i in range(1, WEEKS + 1)], *WEEK_SPEED_COLUMNS])
    df = df.select("reading_id", "segment", *[parse_observed_time(f"week_time_{i}").alias(f"week_at_{i}") for i in range(1, WEEKS + 1)], *WEEK_SPEED_COLUMNS)
    weeks = F.explode(F.array(*[
        F.struct(F.lit(i).alias("week"), F.col(f"week_at_{i}").alias("week_at"), F.col(f"week_speed_{i}").alias("week_speed"))
        for i in range(1, WEEKS + 1)
    ])).alias("w")
    return distinct_readings(df).select("reading_id", "segment", weeks).select("reading_id", "segment", "w.*")


def week_time_alignment_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment, how many weekly time labels sit exactly 7·i days before the observation.

    Each row's labels become two counts before copies are dropped, so that
    step holds four short columns rather than twelve texts.
    """
    df = keyed(load_readings(spark, tables_dir).where(F.col("segment").isNotNull() & F.col("observed_text").isNotNull()),
               ["reading_id", "observed_text", *[f"week_time_{i}" for i in range(1, WEEKS + 1)]])
    df = with_observed_at(df).where(F.col("observed_at").isNotNull())
    aligned, missing = [], []
    for i in range(1, WEEKS + 1):
        at = parse_observed_time(f"week_time_{i}")
        aligned.append(F.when(at == F.col("observed_at") - F.make_interval(days=F.lit(7 * i)), 1).otherwise(0))
        missing.append(F.when(at.isNull(), 1).otherwise(0))
    per_reading = distinct_readings(df.select("reading_id", "segment", sum(aligned[1:], aligned[0]).alias("a"), sum(missing[1:], missing[0]).alias("m")))
    agg = per_reading.groupBy("segment").agg(
        F.count("*").alias("readings"), F.sum("a").alias("aligned"), F.sum("m").alias("missing"))
    return agg.select("segment", "readings", "aligned", "missing",
                      (F.col("readings") * WEEKS - F.col("aligned") - F.col("missing")).alias("misaligned"))


def baseline_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading: current speed against its 12-week baseline (difference and ratio)."""
    df = with_baseline(distinct_readings(keyed(load_readings(spark, tables_dir), ["reading_id", "speed", *WEEK_SPEED_COLUMNS])))
    return df.select(
        "reading_id", "segment", "speed", "baseline_speed",
        (F.col("speed") - F.col("baseline_speed")).alias("deviation"),
        F.when(F.col("baseline_speed") != 0, F.col("speed") / F.col("baseline_speed")).alias("ratio"),
    )


def speed_anomalies(spark: SparkSession, tables_dir: str, min_readings: int = 30, z_limit: float = 3.0) -> DataFrame:
    """Readings whose deviation from the baseline lies more than 3 standard deviations from their segment's mean.

    Segment statistics come from an aggregate (one row per segment) that is
    joined back; adaptive execution broadcasts it once its real size is
    known, so no window ever holds a whole segment.
    """
    df = keyed(load_readings(spark, tables_dir).where(F.col("segment").isNotNull()), ["reading_id", "speed", *WEEK_SPEED_COLUMNS])
    df = with_baseline(distinct_readings(df)).withColumn("deviation", F.col("speed") - F.col("baseline_speed"))
    df = df.where(F.col("deviation").isNotNull()).select("reading_id", "segment", "speed", "baseline_speed", "deviation")
    stats = df.groupBy("segment").agg(
        F.count("*").alias("n"), F.avg("deviation").alias("m"), F.stddev_samp("deviation").alias("s"))
    stats = stats.where((F.col("n") >= min_readings) & (F.col("s") > 0))
    z = (F.col("deviation") - F.col("m")) / F.col("s")
    return df.join(stats, "segment").select("reading_id", "segment", "speed", "baseline_speed", z.alias("z")).where(
        F.abs(F.col("z")) > z_limit)


def latest_reading_per_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each segment's reading with the greatest observation time (then load time, then id)."""
    df = keyed(load_readings(spark, tables_dir).where(F.col("segment").isNotNull() & F.col("observed_text").isNotNull()),
               ["reading_id", "observed_text", "speed", "speed_pct", "loaded_at"])
    df = df.withColumn("observed_at", parse_observed_time("observed_text")).where(F.col("observed_at").isNotNull())
    best = df.groupBy("segment").agg(F.max_by(
        F.struct("reading_id", "observed_at", "speed", "speed_pct", "loaded_at"),
        F.struct("observed_at", "loaded_at", "reading_id")).alias("b"))
    return best.select("segment", "b.reading_id", "b.observed_at", "b.speed", "b.speed_pct", "b.loaded_at")


def road_segment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct known and qualifying readings per (road, segment), per road, and in total.

    Counting happens once per segment; the three levels are sums of those
    counts, so a segment filed under two roads counts for each road but
    only once in the total.
    """
    lookup = load_lookup(spark, tables_dir)
    df = only_known(keyed(load_readings(spark, tables_dir), ["reading_id", "speed_pct"]), lookup)
    per_segment = distinct_readings(df).groupBy("segment").agg(
        F.count("*").alias("readings"), F.count_if(above()).alias("qualifying"))
    by_pair = per_segment.join(segment_roads_pairs(lookup), "segment")
    seg_level = by_pair.select(F.lit("segment").alias("level"), "road", "segment", "readings", "qualifying")
    road_level = by_pair.groupBy("road").agg(F.sum("readings").alias("readings"), F.sum("qualifying").alias("qualifying")).select(
        F.lit("road").alias("level"), "road", F.lit(None).cast("string").alias("segment"), "readings", "qualifying")
    total = per_segment.agg(
        F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"),
        F.coalesce(F.sum("qualifying"), F.lit(0)).alias("qualifying"),
    ).select(F.lit("total").alias("level"), F.lit(None).cast("string").alias("road"),
             F.lit(None).cast("string").alias("segment"), "readings", "qualifying")
    return seg_level.unionByName(road_level).unionByName(total).select(
        "level", "road", "segment", F.col("readings").cast("bigint"), F.col("qualifying").cast("bigint"))


def road_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per road and day: readings, mean speed and share at or above 50 percent."""
    lookup = load_lookup(spark, tables_dir)
    df = only_known(timed_segment_readings(load_readings(spark, tables_dir), ["speed", "speed_pct"]), lookup)
    per_segment = df.groupBy("segment", day_of("observed_at").alias("day")).agg(
        F.count("*").alias("n"), F.sum("speed").alias("speed_sum"), F.count("speed").alias("speed_n"),
        F.count("speed_pct").alias("pct_n"), F.count_if(above()).alias("above_n"))
    per_road = per_segment.join(segment_roads_pairs(lookup), "segment").groupBy("road", "day").agg(
        F.sum("n").alias("readings"), F.sum("speed_sum").alias("speed_sum"), F.sum("speed_n").alias("speed_n"),
        F.sum("pct_n").alias("pct_n"), F.sum("above_n").alias("above_n"))
    return per_road.select(
        "road", "day", "readings",
        (F.col("speed_sum") / F.when(F.col("speed_n") > 0, F.col("speed_n"))).alias("mean_speed"),
        _share("above_n", "pct_n").alias("share_above"))


def segment_daily_coverage(spark: SparkSession, tables_dir: str, slot_minutes: int = 5) -> DataFrame:
    """Per segment and day: distinct five-minute slots with a reading, of the day's 288."""
    per_day = 24 * 60 // slot_minutes
    df = timed_segment_readings(load_readings(spark, tables_dir))
    slot = (F.hour("observed_at") * 60 + F.minute("observed_at")).cast("int") / F.lit(slot_minutes)
    df = df.select("segment", "reading_id", day_of("observed_at").alias("day"), F.floor(slot).alias("slot"))
    agg = df.groupBy("segment", "day").agg(F.count_distinct("slot").alias("slots"), F.count("*").alias("readings"))
    return agg.select("segment", "day", F.col("slots").cast("int").alias("slots"),
                      (F.col("slots") / F.lit(float(per_day))).alias("coverage"), "readings")


def load_latency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per observation day: how many readings loaded on time, within an hour, a day, later or early."""
    df = keyed(load_readings(spark, tables_dir).where(F.col("observed_text").isNotNull()), ["reading_id", "observed_text", "loaded_at"])
    df = df.withColumn("observed_at", parse_observed_time("observed_text")).where(F.col("observed_at").isNotNull())
    df = distinct_readings(df.select("reading_id", "observed_at", "loaded_at"))
    lat = minutes_between("observed_at", "loaded_at")
    df = df.select(day_of("observed_at").alias("day"), lat.alias("lat"))
    return df.groupBy("day").agg(
        F.count("*").alias("readings"),
        F.count_if((F.col("lat") >= 0) & (F.col("lat") <= 10)).alias("on_time"),
        F.count_if((F.col("lat") > 10) & (F.col("lat") <= 60)).alias("within_hour"),
        F.count_if((F.col("lat") > 60) & (F.col("lat") <= 1440)).alias("within_day"),
        F.count_if(F.col("lat") > 1440).alias("later"),
        F.count_if(F.col("lat") < 0).alias("early"),
        F.max("lat").alias("max_latency_min"),
    )


def redelivery_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings delivered more than once for one segment and time, and whether values changed."""
    df = keyed(load_readings(spark, tables_dir).where(F.col("segment").isNotNull() & F.col("observed_text").isNotNull()),
               ["reading_id", "observed_text", "speed", "speed_pct", "loaded_at"])
    df = df.withColumn("observed_at", parse_observed_time("observed_text")).where(F.col("observed_at").isNotNull())
    order = F.struct("loaded_at", "reading_id")
    payload = F.struct("reading_id", "speed", "speed_pct")
    g = df.groupBy("segment", "observed_at").agg(
        F.count_distinct("reading_id").alias("deliveries"),
        F.min_by(payload, order).alias("f"),
        F.max_by(payload, order).alias("l"),
    ).where(F.col("deliveries") >= 2)
    same = F.col("f.speed").eqNullSafe(F.col("l.speed")) & F.col("f.speed_pct").eqNullSafe(F.col("l.speed_pct"))
    return g.select(
        "segment", "observed_at", "deliveries",
        F.col("f.reading_id").alias("first_reading_id"), F.col("l.reading_id").alias("last_reading_id"),
        F.col("f.speed_pct").alias("first_pct"), F.col("l.speed_pct").alias("last_pct"),
        (~same).alias("changed"),
    )


def segment_speed_profile_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment and hour of day: mean speed in the first and in the last calendar month observed, and the change.

    The two months are found by one small aggregate (two dates reach the
    driver) and then used as literal filters; each segment and hour is
    averaged in one pass over the readings of those months.
    """
    df = timed_segment_readings(load_readings(spark, tables_dir).where(F.col("speed").isNotNull()), ["speed"])
    df = df.withColumn("month", F.trunc(day_of("observed_at"), "month"))
    first, last = df.agg(F.min("month"), F.max("month")).first()
    if first is None:
        return df.select("segment", F.lit(0).alias("hour"), F.lit(0.0).alias("first_month_mean"),
                         F.lit(0.0).alias("last_month_mean"), F.lit(0.0).alias("drift")).where(F.lit(False))
    picked = df.where(F.col("month").isin(first, last))
    agg = picked.groupBy("segment", F.hour("observed_at").alias("hour")).agg(
        F.avg(F.when(F.col("month") == F.lit(first), F.col("speed"))).alias("first_month_mean"),
        F.avg(F.when(F.col("month") == F.lit(last), F.col("speed"))).alias("last_month_mean"),
    )
    return agg.where(F.col("first_month_mean").isNotNull() & F.col("last_month_mean").isNotNull()).select(
        "segment", "hour", "first_month_mean", "last_month_mean",
        (F.col("last_month_mean") - F.col("first_month_mean")).alias("drift"))


def curated_readings(readings: DataFrame) -> DataFrame:
    """One current row per (segment, observed_at): the latest load wins, ties by highest id."""
    df = keyed(readings.where(F.col("segment").isNotNull() & F.col("observed_text").isNotNull()),
               ["reading_id", "observed_text", "speed", "speed_pct", "loaded_at"])
    df = df.withColumn("observed_at", parse_observed_time("observed_text")).where(F.col("observed_at").isNotNull())
    return current_per_slot(df.drop("observed_text")).select(
        "segment", "observed_at", "reading_id", "speed", "speed_pct", "loaded_at")


# --- DuckDB statements restating the results -------------------------------------------

_TIMED = (
    f"(SELECT {q.key()} AS segment, {q.observed_at()} AS observed_at, d.* EXCLUDE (segment) FROM {q.DEDUP} d "
    f"WHERE segment IS NOT NULL AND {q.observed_at()} IS NOT NULL)"
)
_KNOWN = "segment IN (SELECT segment FROM segment_roads WHERE segment IS NOT NULL)"
_PAIRS = "(SELECT DISTINCT segment, road FROM segment_roads WHERE segment IS NOT NULL)"

SEGMENT_PCT_HISTOGRAM_SQL = f"""
SELECT {q.key()} AS segment, CAST(floor(speed_pct / 10) * 10 AS INTEGER) AS band, count(*) AS readings
FROM {q.DEDUP} WHERE segment IS NOT NULL AND speed_pct IS NOT NULL GROUP BY 1, 2
"""

SEGMENT_HOURLY_PROFILE_SQL = f"""
SELECT segment, CAST(hour(observed_at) AS INTEGER) AS hour, count(*) AS readings, avg(speed) AS mean_speed,
       avg(speed_pct) AS mean_pct,
       CASE WHEN count(speed_pct) > 0 THEN count(*) FILTER (WHERE speed_pct >= 50) / count(speed_pct) END AS share_above
FROM {_TIMED} GROUP BY 1, 2
"""

ROAD_HOURLY_PROFILE_SQL = f"""
SELECT p.road, CAST(hour(t.observed_at) AS INTEGER) AS hour, count(*) AS readings, count(DISTINCT t.segment) AS segments,
       avg(t.speed) AS mean_speed, avg(t.speed_pct) AS mean_pct
FROM {_TIMED} t JOIN {_PAIRS} p ON p.segment = t.segment GROUP BY 1, 2
"""

HOUR_OF_DAY_PIVOT_SQL = f"""
SELECT segment, {', '.join(f'avg(speed_pct) FILTER (WHERE hour(observed_at) = {h}) AS h{h:02d}' for h in range(24))}
FROM {_TIMED} GROUP BY segment
"""

SEGMENT_PEAK_HOURS_SQL = f"""
SELECT segment, CAST(row_number() OVER (PARTITION BY segment ORDER BY round(mean_pct, 6), hour) AS INTEGER) AS rank, hour, mean_pct
FROM (SELECT {q.key()} AS segment, CAST(hour({q.observed_at()}) AS INTEGER) AS hour, avg(speed_pct) AS mean_pct
      FROM {q.DEDUP} WHERE segment IS NOT NULL AND speed_pct IS NOT NULL AND {q.observed_at()} IS NOT NULL GROUP BY 1, 2)
"""

SEGMENT_WEEKLY_MEANS_SQL = f"""
WITH d AS (SELECT {q.key()} AS segment, * EXCLUDE (segment) FROM {q.DEDUP} WHERE segment IS NOT NULL),
u AS (
  SELECT segment, 0 AS week, speed AS v FROM d
  {' '.join(f'UNION ALL SELECT segment, {i}, week_speed_{i} FROM d' for i in range(1, 13))}
)
SELECT segment, CAST(week AS INTEGER) AS week, count(v) AS readings, avg(v) AS mean_speed FROM u GROUP BY 1, 2
"""

WEEKLY_HISTORY_UNPIVOT_SQL = f"""
WITH d AS (SELECT * FROM {q.DEDUP})
{' UNION ALL '.join(f"SELECT reading_id, {q.key()} AS segment, CAST({i} AS INTEGER) AS week, {q.observed_at(f'week_time_{i}')} AS week_at, week_speed_{i} AS week_speed FROM d" for i in range(1, 13))}
"""

WEEK_TIME_ALIGNMENT_CHECK_SQL = f"""
WITH t AS (SELECT * FROM {_TIMED}),
u AS (
  {' UNION ALL '.join(f"SELECT segment, {q.observed_at(f'week_time_{i}')} AS w, observed_at - INTERVAL {7 * i} DAY AS e FROM t" for i in range(1, 13))}
)
SELECT r.segment, r.readings, u2.aligned, u2.missing, u2.misaligned
FROM (SELECT segment, count(*) AS readings FROM t GROUP BY 1) r
JOIN (SELECT segment, count(*) FILTER (WHERE w = e) AS aligned, count(*) FILTER (WHERE w IS NULL) AS missing,
             count(*) FILTER (WHERE w IS NOT NULL AND w <> e) AS misaligned FROM u GROUP BY 1) u2 USING (segment)
"""

BASELINE_DEVIATION_SQL = f"""
SELECT reading_id, {q.key()} AS segment, speed, {q.baseline()} AS baseline_speed,
       speed - {q.baseline()} AS deviation,
       CASE WHEN {q.baseline()} <> 0 THEN speed / {q.baseline()} END AS ratio
FROM {q.DEDUP}
"""

SPEED_ANOMALIES_SQL = f"""
WITH d AS (
  SELECT reading_id, {q.key()} AS segment, speed, {q.baseline()} AS baseline_speed, speed - {q.baseline()} AS deviation
  FROM {q.DEDUP} WHERE segment IS NOT NULL
), v AS (SELECT * FROM d WHERE deviation IS NOT NULL),
s AS (SELECT segment, count(*) AS n, avg(deviation) AS m, stddev_samp(deviation) AS sd FROM v GROUP BY 1)
SELECT v.reading_id, v.segment, v.speed, v.baseline_speed, (v.deviation - s.m) / s.sd AS z
FROM v JOIN s USING (segment) WHERE s.n >= 30 AND s.sd > 0 AND abs((v.deviation - s.m) / s.sd) > 3
"""

LATEST_READING_PER_SEGMENT_SQL = f"""
SELECT segment, reading_id, observed_at, speed, speed_pct, loaded_at FROM (
  SELECT {q.key()} AS segment, reading_id, {q.observed_at()} AS observed_at, speed, speed_pct, loaded_at,
         row_number() OVER (PARTITION BY {q.key()} ORDER BY {q.observed_at()} DESC, loaded_at DESC, reading_id DESC) AS rn
  FROM speed_readings WHERE segment IS NOT NULL AND {q.observed_at()} IS NOT NULL
) WHERE rn = 1
"""

ROAD_SEGMENT_ROLLUP_SQL = f"""
WITH k AS (SELECT DISTINCT reading_id, {q.key()} AS segment, speed_pct FROM speed_readings WHERE {q.key()} IN (SELECT segment FROM segment_roads)),
p AS (SELECT p.road, k.* FROM k JOIN {_PAIRS} p USING (segment))
SELECT 'segment' AS level, road, segment, count(DISTINCT reading_id) AS readings,
       count(DISTINCT reading_id) FILTER (WHERE speed_pct >= 50) AS qualifying FROM p GROUP BY road, segment
UNION ALL
SELECT 'road', road, NULL, count(DISTINCT reading_id), count(DISTINCT reading_id) FILTER (WHERE speed_pct >= 50) FROM p GROUP BY road
UNION ALL
SELECT 'total', NULL, NULL, count(DISTINCT reading_id), count(DISTINCT reading_id) FILTER (WHERE speed_pct >= 50) FROM k
"""

ROAD_DAILY_SUMMARY_SQL = f"""
SELECT p.road, CAST(t.observed_at AS DATE) AS day, count(*) AS readings, avg(t.speed) AS mean_speed,
       CASE WHEN count(t.speed_pct) > 0 THEN count(*) FILTER (WHERE t.speed_pct >= 50) / count(t.speed_pct) END AS share_above
FROM {_TIMED} t JOIN {_PAIRS} p ON p.segment = t.segment GROUP BY 1, 2
"""

SEGMENT_DAILY_COVERAGE_SQL = f"""
SELECT segment, CAST(observed_at AS DATE) AS day,
       CAST(count(DISTINCT (hour(observed_at) * 60 + minute(observed_at)) // 5) AS INTEGER) AS slots,
       count(DISTINCT (hour(observed_at) * 60 + minute(observed_at)) // 5) / 288.0 AS coverage,
       count(*) AS readings
FROM {_TIMED} GROUP BY 1, 2
"""

LOAD_LATENCY_PROFILE_SQL = f"""
WITH d AS (
  SELECT CAST({q.observed_at()} AS DATE) AS day, {q.minutes(q.observed_at(), 'loaded_at')} AS lat
  FROM {q.DEDUP} WHERE {q.observed_at()} IS NOT NULL
)
SELECT day, count(*) AS readings, count(*) FILTER (WHERE lat >= 0 AND lat <= 10) AS on_time,
       count(*) FILTER (WHERE lat > 10 AND lat <= 60) AS within_hour,
       count(*) FILTER (WHERE lat > 60 AND lat <= 1440) AS within_day,
       count(*) FILTER (WHERE lat > 1440) AS later, count(*) FILTER (WHERE lat < 0) AS early,
       max(lat) AS max_latency_min
FROM d GROUP BY day
"""

REDELIVERY_CORRECTIONS_SQL = f"""
WITH d AS (
  SELECT {q.key()} AS segment, {q.observed_at()} AS observed_at, reading_id, speed, speed_pct, loaded_at
  FROM speed_readings WHERE segment IS NOT NULL AND {q.observed_at()} IS NOT NULL
), g AS (
  SELECT segment, observed_at, count(DISTINCT reading_id) AS deliveries,
         arg_min(struct_pack(reading_id, speed, speed_pct), struct_pack(loaded_at, reading_id)) AS f,
         arg_max(struct_pack(reading_id, speed, speed_pct), struct_pack(loaded_at, reading_id)) AS l
  FROM d GROUP BY 1, 2
)
SELECT segment, observed_at, deliveries, f.reading_id AS first_reading_id, l.reading_id AS last_reading_id,
       f.speed_pct AS first_pct, l.speed_pct AS last_pct,
       NOT (f.speed IS NOT DISTINCT FROM l.speed AND f.speed_pct IS NOT DISTINCT FROM l.speed_pct) AS changed
FROM g WHERE deliveries >= 2
"""

SEGMENT_SPEED_PROFILE_DRIFT_SQL = f"""
WITH t AS (SELECT segment, observed_at, speed, date_trunc('month', observed_at) AS month FROM {_TIMED} WHERE speed IS NOT NULL),
b AS (SELECT min(month) AS lo, max(month) AS hi FROM t),
a AS (
  SELECT segment, CAST(hour(observed_at) AS INTEGER) AS hour,
         avg(speed) FILTER (WHERE month = (SELECT lo FROM b)) AS first_month_mean,
         avg(speed) FILTER (WHERE month = (SELECT hi FROM b)) AS last_month_mean
  FROM t GROUP BY 1, 2
)
SELECT segment, hour, first_month_mean, last_month_mean, last_month_mean - first_month_mean AS drift
FROM a WHERE first_month_mean IS NOT NULL AND last_month_mean IS NOT NULL
"""
