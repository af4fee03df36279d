"""Jobs that win back data: misspelt segment names, and speeds that later readings carry along."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions import epoch_seconds, parse_observed_time
from roadpulse.operators.lookup import bounded_side, known_segments, only_unknown
from roadpulse.operators.readings import current_per_slot, keyed
from roadpulse.plans import sql_parts as q
from roadpulse.schemas import WEEK_SPEED_COLUMNS, WEEK_TIME_COLUMNS, WEEKS
from roadpulse.sources.tables import readings as load_readings
from roadpulse.sources.tables import segment_roads as load_lookup


def reduced_name(name: str) -> Column:
    """A name for comparison: lower case, each run of white space as one space, none at either end."""
    return F.btrim(F.regexp_replace(F.lower(name), r"(?U)[\s ]+", " "), F.lit(" "))


def _beginnings(name: str, longest: int) -> Column:
    """Beginnings of a name of at most ``longest`` characters that no letter or digit continues."""
    ends = F.sequence(F.lit(1), F.least(F.length(name), F.lit(longest)))
    whole = F.filter(ends, lambda n: ~F.substring(F.col(name), n + 1, F.lit(1)).rlike(r"[\p{L}\p{Nd}]"))
    return F.when((F.length(name) > 0) & F.lit(longest > 0), F.transform(whole, lambda n: F.substring(F.col(name), F.lit(1), n)))


def segment_name_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each reading name that the lookup does not know: the segment probably meant, and its readings.

    Names match despite case, spacing and notes after them.  Each name is cut
    at its word ends and every beginning meets the lookup by an equi-join, so
    names are never compared all with all; the longest match wins.
    """
    lookup = load_lookup(spark, tables_dir)
    names = (only_unknown(keyed(load_readings(spark, tables_dir).where(F.col("segment").isNotNull()), ["reading_id"]), lookup)
             .groupBy("segment").agg(F.count_distinct("reading_id").alias("readings")))
    meant = (known_segments(lookup).select(reduced_name("segment").alias("beginning"), F.col("segment").alias("suggested"))
             .where("beginning <> ''").groupBy("beginning").agg(F.min("suggested").alias("suggested")))
    longest = meant.agg(F.max(F.length("beginning"))).first()[0] or 0
    cut = names.withColumn("_name", reduced_name("segment")).select("segment", "readings", F.explode_outer(_beginnings("_name", longest)).alias("beginning"))
    size = F.when(F.col("suggested").isNotNull(), F.length("beginning"))
    return (cut.join(bounded_side(meant), "beginning", "left").groupBy("segment")
            .agg(F.max_by("suggested", size).alias("suggested"), F.first("readings").alias("readings")))


WEEK_SECONDS = 7 * 86400
PART_SECONDS = 6 * 3600
"""Part of the week whose readings of one segment travel to one task: few enough rows, yet enough to sum them up there."""


def weekly_values(readings: DataFrame, first_week: int = 1) -> DataFrame:
    """The speeds that each reading carries, gathered by segment and second of the week.

    Week 0 is the reading's own speed.  Times that lie whole weeks apart share their second of the week, so a
    reading mostly travels once, with all its speeds, and what belongs to one time still meets in one task.
    Returns ``segment``, ``part`` (of the week), ``second``, ``reading_id``, ``loaded_at``, ``offers`` (the speeds from
    ``first_week`` on; NULL without a time at this second) and ``weeks``, dealt by the first two.  An offer's time lies
    in the week ``weeks[i] - i`` since 1970: for a regular history, all ``weeks`` are equal and take hardly any room.
    """
    pairs = [("observed_text", "speed"), *zip(WEEK_TIME_COLUMNS, WEEK_SPEED_COLUMNS, strict=True)][first_week:]
    df = keyed(readings.where(F.col("segment").isNotNull()), ["reading_id", "loaded_at", *[c for pair in pairs for c in pair]])
    df = df.select("segment", "reading_id", "loaded_at", F.array(*[F.col(v).cast("double") for _, v in pairs]).alias("speeds"),
                   F.array(*[F.when(F.col(v).isNotNull(), epoch_seconds(parse_observed_time(t))) for t, v in pairs]).alias("times"))
    seconds = F.array_distinct(F.transform(F.array_compact("times"), lambda t: F.pmod(t, F.lit(WEEK_SECONDS)).cast("int")))
    df = df.select("*", F.explode(seconds).alias("second"))
    here = F.transform("times", lambda t: F.when(F.pmod(t, F.lit(WEEK_SECONDS)) == F.col("second"), F.floor(t / WEEK_SECONDS).cast("int")))
    offers = F.zip_with("speeds", here, lambda v, week: F.when(week.isNotNull(), v)).alias("offers")
    df = df.select("segment", F.floor(F.col("second") / PART_SECONDS).cast("int").alias("part"), "second", "reading_id", "loaded_at",
                   offers, F.transform(here, lambda week, i: week + i).alias("weeks"))
    return df.repartition("segment", "part")


def speed_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each segment's longest speed series, from its readings and the weekly speeds that they carry.

    A measured speed always wins; else the one carried over the fewest weeks,
    then the latest load.
    """
    offered = weekly_values(load_readings(spark, tables_dir), 0).select("*", F.posexplode("offers").alias("week", "speed")).where("speed is not null")
    offered = offered.select("segment", "part", "second", (F.get("weeks", F.col("week")) - F.col("week")).alias("since"), (-F.col("week")).alias("nearest"),
                             "loaded_at", "reading_id", "speed")
    best = current_per_slot(offered, ("segment", "part", "second", "since"), ("nearest", "loaded_at", "reading_id"))
    observed_at = F.timestamp_add("SECOND", F.col("second"), F.timestamp_add("WEEK", F.col("since"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))
    return best.select("segment", observed_at.alias("observed_at"), "speed", (-F.col("nearest")).cast("int").alias("week"), "reading_id")


def weekly_speed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment and week: the speeds of earlier weeks that readings carry, against those measured then.

    A reading brings its own speed along with those it carries.  The speeds measured at one second of the week are
    few, one for each week of the history, and meet all that was carried to these times where they arrive.
    """
    moment = Window.partitionBy("segment", "part", "second")
    loads = moment.orderBy("own", "loaded_at", "reading_id")
    df = weekly_values(load_readings(spark, tables_dir), 0).withColumn("own", F.get("weeks", F.lit(0)))
    df = df.select("*", F.lag("reading_id").over(loads).eqNullSafe(F.col("reading_id")).alias("copy"),
                   (F.col("own").isNotNull() & ~F.lead("own").over(loads).eqNullSafe(F.col("own"))).alias("newest"))
    measured = F.collect_list(F.when(F.col("newest"), F.struct("own", F.get("offers", F.lit(0)).alias("speed")))).over(moment)
    df = df.withColumn("measured", measured).where(~F.col("copy"))
    pairs = (df.select("segment", "weeks", F.map_from_entries("measured").alias("measured"), F.posexplode("offers").alias("week", "carried_speed"))
             .where("week > 0 and carried_speed is not null"))
    pairs = pairs.select("segment", "week", "carried_speed", F.try_element_at("measured", F.get("weeks", F.col("week")) - F.col("week")).alias("speed"))
    return (pairs.groupBy("segment", "week")
            .agg(F.count("*").alias("carried"), F.count("speed").alias("measured"), F.count_if(F.col("speed") == F.col("carried_speed")).alias("same"),
                 F.avg(F.abs(F.col("speed") - F.col("carried_speed"))).alias("mean_abs_diff")))


def _reduced_sql(x: str) -> str:
    return f"trim(regexp_replace(lower({x}), '[\\s\\x0B\\x85\\pZ]+', ' ', 'g'), ' ')"


SEGMENT_NAME_REPAIR_SQL = f"""
WITH names AS (
  SELECT {q.key()} AS segment, count(DISTINCT reading_id) AS readings FROM speed_readings
  WHERE segment IS NOT NULL AND {q.key()} NOT IN (SELECT segment FROM segment_roads WHERE segment IS NOT NULL) GROUP BY 1),
fits AS (
  SELECT n.segment, l.segment AS suggested, row_number() OVER (PARTITION BY n.segment ORDER BY length({_reduced_sql('l.segment')}) DESC, l.segment) AS rank
  FROM names n JOIN (SELECT DISTINCT segment FROM segment_roads WHERE segment IS NOT NULL) l
    ON {_reduced_sql('l.segment')} <> '' AND starts_with({_reduced_sql('n.segment')}, {_reduced_sql('l.segment')})
   AND NOT regexp_matches(substr({_reduced_sql('n.segment')}, length({_reduced_sql('l.segment')}) + 1, 1), '[\\pL\\p{{Nd}}]'))
SELECT n.segment, f.suggested, n.readings FROM names n LEFT JOIN fits f ON f.segment = n.segment AND f.rank = 1
"""


def _offers_sql(first: int) -> str:
    weeks = [("observed_text", "speed"), *((f"week_time_{i}", f"week_speed_{i}") for i in range(1, WEEKS + 1))]
    return " UNION ALL ".join(
        f"SELECT {q.key()} AS segment, {q.observed_at(t)} AS observed_at, {v} AS speed, {i} AS week, loaded_at, reading_id FROM r"
        for i, (t, v) in enumerate(weeks) if i >= first)


SPEED_HISTORY_BACKFILL_SQL = f"""
WITH r AS {q.DEDUP}, offered AS ({_offers_sql(0)})
SELECT segment, observed_at, speed, week, reading_id FROM offered
WHERE segment IS NOT NULL AND observed_at IS NOT NULL AND speed IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY segment, observed_at ORDER BY week, loaded_at DESC, reading_id DESC) = 1
"""

WEEKLY_SPEED_RECONCILIATION_SQL = f"""
WITH r AS {q.DEDUP}, carried AS ({_offers_sql(1)}),
measured AS (
  SELECT {q.key()} AS segment, {q.observed_at()} AS observed_at, speed FROM r WHERE speed IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {q.key()}, {q.observed_at()} ORDER BY loaded_at DESC, reading_id DESC) = 1)
SELECT c.segment, c.week, count(*) AS carried, count(m.speed) AS measured, count(*) FILTER (m.speed = c.speed) AS same,
       avg(abs(m.speed - c.speed)) AS mean_abs_diff
FROM carried c LEFT JOIN measured m ON m.segment = c.segment AND m.observed_at = c.observed_at
WHERE c.segment IS NOT NULL AND c.observed_at IS NOT NULL AND c.speed IS NOT NULL GROUP BY 1, 2
"""
