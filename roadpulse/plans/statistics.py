"""Distribution statistics per segment: exact and approximate percentiles,
approximate daily counts, heavy segments, and an outlier-trimmed hourly speed.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import day_of, parse_observed_time
from roadpulse.operators.lookup import bounded_side
from roadpulse.operators.readings import distinct_readings, keyed, timed_segment_readings
from roadpulse.operators.sequence import running_sum
from roadpulse.plans import sql_parts as q
from roadpulse.session import shared_dir
from roadpulse.sources.tables import readings as load_readings

PERCENTILES = (0.5, 0.85)


def exact_percentiles(values: DataFrame, key: str, value: str, probs=PERCENTILES, bucket_width: float = 1.0) -> DataFrame:
    """Exact linear-interpolation percentiles of ``value`` per ``key``, without sorting a key in one task.

    Values are first counted per (key, value); the cumulative count over
    ascending values is a bucketed running sum, so a busy key is spread over
    many partitions.  Each percentile p sits at position 1 + p(n - 1): the
    values covering the two neighbouring ranks are found by a join with one
    row of target ranks per key and interpolated.
    """
    counts = values.groupBy(key, value).agg(F.count("*").alias("_c"))
    bucket = F.floor(F.col(value) / F.lit(bucket_width)).cast("long")
    counts = counts.withColumn("_bucket", F.coalesce(bucket, F.lit(0).cast("long")))
    cum = running_sum(counts, [key], [F.col(value)], "_c", name="_cum")
    # Totals come from the same cumulative table, so the counted values are
    # computed once and shared by both sides of the join below.
    totals = cum.groupBy(key).agg(F.max("_cum").alias("_n"))
    targets = totals
    for i, p in enumerate(probs):
        pos = F.lit(1.0) + F.lit(p) * (F.col("_n") - 1)
        targets = targets.withColumn(f"_lo{i}", F.floor(pos)).withColumn(f"_hi{i}", F.ceil(pos)).withColumn(
            f"_fr{i}", pos - F.floor(pos))
    joined = cum.join(targets, key)

    def covers(rank: str):
        return (F.col("_cum") - F.col("_c") < F.col(rank)) & (F.col(rank) <= F.col("_cum"))

    aggs = [F.first("_n").alias("_n")]
    for i in range(len(probs)):
        aggs += [
            F.max(F.when(covers(f"_lo{i}"), F.col(value))).alias(f"_vlo{i}"),
            F.max(F.when(covers(f"_hi{i}"), F.col(value))).alias(f"_vhi{i}"),
            F.first(f"_fr{i}").alias(f"_f{i}"),
        ]
    hits = [covers(f"_lo{i}") | covers(f"_hi{i}") for i in range(len(probs))]
    any_hit = hits[0]
    for h in hits[1:]:
        any_hit = any_hit | h
    picked = joined.where(any_hit).groupBy(key).agg(*aggs)
    out = [F.col(key), F.col("_n").alias("readings")]
    for i, p in enumerate(probs):
        lo, hi, fr = F.col(f"_vlo{i}"), F.col(f"_vhi{i}"), F.col(f"_f{i}")
        out.append((lo + (hi - lo) * fr).alias(f"p{int(round(p * 100))}"))
    return picked.select(*out)


def segment_pct_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 85th percentile of speed percentage per segment (distinct readings)."""
    df = keyed(load_readings(spark, tables_dir).where(F.col("segment").isNotNull() & F.col("speed_pct").isNotNull()),
               ["reading_id", "speed_pct"])
    return exact_percentiles(distinct_readings(df), "segment", "speed_pct")


def approx_pct_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 85th percentile per segment over all non-NULL values, copies included.

    ``percentile_approx`` keeps a mergeable quantile sketch per segment and
    task, so a segment of any size costs bounded memory; with accuracy
    10,000 the rank error is at most n / 10,000.
    """
    df = keyed(load_readings(spark, tables_dir).where(F.col("segment").isNotNull() & F.col("speed_pct").isNotNull()),
               ["speed_pct"])
    agg = df.groupBy("segment").agg(
        F.count("*").alias("readings"),
        F.percentile_approx("speed_pct", list(PERCENTILES), accuracy).alias("_p"),
    )
    return agg.select("segment", "readings", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p85"))


def approx_daily_segment_counts(spark: SparkSession, tables_dir: str, exact_below: int = 1000,
                                rsd: float = 0.01) -> DataFrame:
    """Per day: estimated distinct segments and readings, exact for small days.

    A HyperLogLog sketch per day gives both estimates in one pass.  Where
    an estimate is under ``exact_below`` that count is taken again exactly,
    for that day and that count only: distinct segments through a
    (day, segment) aggregate, distinct readings through the rows of the
    small days alone.  The per-day table is checkpointed so the first pass
    runs once.
    """
    keyed_rows = keyed(load_readings(spark, tables_dir).where(F.col("segment").isNotNull()),
                       ["reading_id", "observed_text"])
    rows = keyed_rows.select("segment", "reading_id", day_of(parse_observed_time("observed_text")).alias("day"))
    rows = rows.where(F.col("day").isNotNull())
    approx = rows.groupBy("day").agg(
        F.approx_count_distinct("segment", rsd).alias("segments"),
        F.approx_count_distinct("reading_id", rsd).alias("readings"),
    )
    shared_dir(spark)
    approx = approx.checkpoint(eager=True)
    few_segments = approx.where(F.col("segments") < exact_below).select("day")
    few_readings = approx.where(F.col("readings") < exact_below).select("day")
    exact_segments = rows.select("day", "segment").join(bounded_side(few_segments), "day", "left_semi").groupBy(
        "day").agg(F.count_distinct("segment").alias("x_segments"))
    exact_readings = rows.select("day", "reading_id").join(bounded_side(few_readings), "day", "left_semi").groupBy(
        "day").agg(F.count_distinct("reading_id").alias("x_readings"))
    out = approx.join(exact_segments, "day", "left").join(exact_readings, "day", "left")
    return out.select(
        "day",
        F.coalesce(F.col("x_segments"), F.col("segments")).alias("segments"),
        F.coalesce(F.col("x_readings"), F.col("readings")).alias("readings"),
    )


def approx_busy_segments(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Segments holding at least 1% of all readings (rows with a segment, copies included).

    Counts per segment are exact: each task pre-aggregates its rows to one
    count per segment before the shuffle, so memory grows with the number of
    segments, never with rows.  The total is the sum of those counts.
    """
    counts = keyed(load_readings(spark, tables_dir).where(F.col("segment").isNotNull())).groupBy("segment").agg(
        F.count("*").alias("rows"))
    shared_dir(spark)
    counts = counts.checkpoint(eager=True)
    total = counts.agg(F.sum("rows")).first()[0] or 0
    return counts.where(F.col("rows") >= F.lit(share * total)).select(
        "segment", "rows", (F.col("rows") / F.lit(float(total))).alias("share"))


def robust_hourly_baseline(spark: SparkSession, tables_dir: str, sigmas: float = 3.0) -> DataFrame:
    """Per segment and hour of day: mean and population deviation of speed after iteratively dropping outliers.

    Each group starts with all its speeds; each round drops every kept speed
    further than ``sigmas`` deviations from the kept mean, until a round
    drops nothing.  Speeds are folded to (group, speed, count) first, so a
    round works on distinct values, not readings.  Each round writes two
    checkpoints: the small per-group table (statistics and drops) and the
    values still in play; groups leave the loop as soon as they settle.  A
    round that goes on drops at least one value, so the loop ends.
    """
    shared_dir(spark)
    df = timed_segment_readings(load_readings(spark, tables_dir).where(F.col("speed").isNotNull()), ["speed"])
    keys = ["segment", "hour"]
    active = df.groupBy("segment", F.hour("observed_at").alias("hour"), "speed").agg(F.count("*").alias("c"))
    active = active.checkpoint(eager=True)
    settled = []
    for rnd in count(1):
        mean = active.groupBy(*keys).agg(
            F.sum("c").alias("n"), (F.sum(F.col("c") * F.col("speed")) / F.sum("c")).alias("m"))
        stats = active.join(mean, keys).groupBy(*keys, "n", "m").agg(
            F.sqrt(F.sum(F.col("c") * (F.col("speed") - F.col("m")) ** 2) / F.first("n")).alias("s"))
        out = F.abs(F.col("speed") - F.col("m")) > F.lit(sigmas) * F.col("s")
        marked = active.join(stats, keys).withColumn("_out", out)
        groups = marked.groupBy(*keys, "n", "m", "s").agg(F.count_if("_out").alias("_d")).checkpoint(eager=True)
        settled.append(groups.where(F.col("_d") == 0).select(
            *keys, F.col("n").alias("kept"), F.col("m").alias("mean_speed"), F.col("s").alias("sd_speed"),
            F.lit(rnd).alias("rounds")))
        moving = groups.where(F.col("_d") > 0).select(*keys)
        if moving.isEmpty():
            break
        active = marked.join(moving, keys, "left_semi").where(~F.col("_out")).select(*keys, "speed", "c")
        active = active.checkpoint(eager=True)
    done = settled[0]
    for part in settled[1:]:
        done = done.unionByName(part)
    return done.select("segment", "hour", F.col("kept").cast("bigint"), "mean_speed", "sd_speed", F.col("rounds").cast("int"))


# --- DuckDB statements restating the results -------------------------------------------

SEGMENT_PCT_PERCENTILES_SQL = f"""
SELECT {q.key()} AS segment, count(*) AS readings, quantile_cont(speed_pct, 0.5) AS p50, quantile_cont(speed_pct, 0.85) AS p85
FROM {q.DEDUP} WHERE segment IS NOT NULL AND speed_pct IS NOT NULL GROUP BY 1
"""
