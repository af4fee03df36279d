"""Personal data: checked rules, and boosted trees that judge what wide patterns propose besides.

Generators propose many overlapping spans: number groups of any form, account numbers,
addresses without a full host or in another notation.  Those
inside a span that the rules confirm are examples of personal data, those on a span that the rules refuse
(a wrong check digit, an impossible address part) or inside a longer word are counter-examples.  Trees over
format and context learn from both and judge every proposal outside the confirmed spans.  A proposal with right
check digits is no counter-example.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm import spans as sp
from roadpulse.session import materialize
from roadpulse.sources import read_table

KINDS = ["email", "ip", "card", "phone"]
FALSE_ALARMS = 0.001
"""The share of counter-examples that may score above the calibrated threshold."""

# A run is entered at its start only (or where the last match ended), so long runs are read once.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[ -]?[0-9]){12,}+"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_PROPOSED = [
    (0, r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++", "@"),
    (2, r"[0-9](?:[ ./-]?[0-9]){11,}+", "[0-9]"),
    (3, r"\(?[0-9]{2,4}\)?[ ./-]?[0-9]{3,4}[ ./-][0-9]{3,4}", "[0-9]"),
    (3, r"(?<![0-9])[0-9]{2,5}[ ./-]?[0-9]{5,10}(?![0-9])", "[0-9]{5}"),
    (3, r"(?<![0-9])[0-9]{2}(?:[ ./-][0-9]{2}){3,6}+(?![0-9])", "[0-9]{2}[ ./-][0-9]{2}[ ./-][0-9]{2}"),
    (2, r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}"),
    (1, r"(?<![0-9])[0-9]{1,3}(?:(?:[.,_-]| ?[\[(](?:\.|dot)[\])] ?)[0-9]{1,3}){3}(?![0-9])", "[0-9]{1,3}[^0-9]{1,7}[0-9]{1,3}[^0-9]"),
    (1, r"(?<![A-Za-z0-9:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![A-Za-z0-9:])", ":[0-9A-Fa-f:]"),
    (0, r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++", r"[\[(]at[\])]"),
]
FEATURES = ["kind", "n_digits", "length", "n_groups", "longest_group", "checked", "after_letter", "before_letter", "after_mark"]


def luhn(number: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    def weighed(i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda total, i: total + weighed(i)) % 10 == 0


def account_checked(number: Column) -> Column:
    """Whether the check digits of an international account number, without spaces, are right."""
    moved = F.concat(F.substring(number, 5, 99), F.substring(number, 1, 4))

    def added(total: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code >= 65, total * 100 + code - 55).otherwise(total * 10 + code - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), added) == 1


def confirmed(span: Column) -> Column:
    """Whether a match of its kind's rule passes the checks of that kind."""
    n = F.length(sp.digits(span["match"]))
    return (F.when(span["kind"] == 0, True)
            .when(span["kind"] == 1, span["match"].rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"))
            .when(span["kind"] == 2, F.when(n.between(13, 19), luhn(sp.digits(span["match"]))).otherwise(False))
            .otherwise(n.between(9, 15)))


def _described(span: Column) -> Column:
    """A proposal with its format and its context."""
    before, after = span["before"], span["after"]
    groups = F.filter(F.split(span["match"], "[^0-9]+"), lambda x: x != "")
    number = sp.digits(span["match"])
    return F.struct(
        span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), F.length(number).alias("n_digits"),
        F.length(span["match"]).alias("length"), F.size(groups).alias("n_groups"),
        F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)).alias("longest_group"),
        F.when(span["match"].rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9 ]+$"), account_checked(F.replace(span["match"], F.lit(" "), F.lit(""))))
        .when(F.length(number).between(13, 19), luhn(number)).otherwise(False).cast("int").alias("checked"),
        before.rlike(r"[\p{L}0-9_]").cast("int").alias("after_letter"), after.rlike(r"[\p{L}0-9_]").cast("int").alias("before_letter"),
        before.rlike(r"[.:=/#$&%*-]").cast("int").alias("after_mark"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """All spans of personal data in each whole text.

    Reads ``doc_id`` and ``text``; a null text counts as an empty one.  Returns one row per row of
    ``documents``: ``doc_id``, ``confirmed`` (spans that the rules find, by kind and start) and ``spans`` (these
    and the spans that the trees add, which overlap none of them).  Places are code points, the end exclusive.
    """
    rules = F.concat(sp.matches("text", _EMAIL, 0, "@"), sp.matches("text", _IP, 1, r"[0-9]\.[0-9]"),
                     sp.matches("text", _CARD, 2, "[0-9][ -]?[0-9]"), sp.matches("text", _PHONE, 3, r"\+[0-9]"))
    proposals = F.concat(*(sp.matches("text", pattern, kind, hint) for kind, pattern, hint in _PROPOSED))
    found = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .select("doc_id", "text", rules.alias("ruled"), proposals.alias("proposed"))
             .select("doc_id", F.monotonically_increasing_id().alias("row"), F.filter("ruled", confirmed).alias("confirmed"),
                     F.filter("ruled", lambda x: ~confirmed(x) & (F.length(sp.digits(x["match"])) > 8)).alias("refused"),
                     F.transform("proposed", _described).alias("proposed")))
    found = materialize(found)
    def each(spans: str) -> DataFrame:
        return found.where(F.size(spans) > 0).select("row", F.explode(spans).alias("p")).select("row", "p.*")

    one = sp.with_meeting(sp.with_meeting(each("proposed"), each("confirmed"), "known"), each("refused"), "wrong")
    one = one.withColumn("label", F.when(F.col("known"), 1).when(
        (F.col("checked") == 0) & (F.col("wrong") | ((F.col("after_letter") + F.col("before_letter")) > 0)), 0))
    return _with_added(found, materialize(one))


def _with_added(found: DataFrame, proposals: DataFrame) -> DataFrame:
    """Overlapping proposals that the trees accept become one span of the first one's kind."""
    added = _judged(proposals)
    if added is None:
        return found.select("doc_id", "confirmed", F.col("confirmed").alias("spans"))
    in_order = Window.partitionBy("row").orderBy("start", F.desc("end"), "kind")
    opens = F.coalesce(F.col("start") >= F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    apart = (added.withColumn("opens", opens.cast("int")).withColumn("group", F.sum("opens").over(in_order))
             .groupBy("row", "group").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max(F.when(F.col("opens") == 1, F.col("kind"))).alias("kind")))
    span = F.struct("kind", "start", "end", *(F.lit("").alias(c) for c in ("match", "before", "after")))
    spans = apart.groupBy("row").agg(F.collect_list(span).alias("added"))
    every = F.array_sort(F.concat("confirmed", F.coalesce("added", F.array().cast(sp.SPAN))))
    return found.join(spans, "row", "left").select("doc_id", "confirmed", every.alias("spans"))


def _judged(proposals: DataFrame) -> DataFrame | None:
    """The proposals outside confirmed spans that the trees accept; None if there are no examples of both kinds.

    The trees learn from every example; those with equal features and label are one row that weighs as many.
    """
    with_features = VectorAssembler(inputCols=FEATURES, outputCol="features").transform
    examples = materialize(with_features(
        proposals.where("label is not null").groupBy(*FEATURES, F.col("label").cast("double").alias("label"))
        .agg(F.count("*").alias("times")).orderBy(*FEATURES, "label")).select("features", "label", "times"))
    if examples.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1, weightCol="times").fit(examples)
    chance = vector_to_array("probability")[1]
    refused = model.transform(examples).where("label = 0").select(chance.alias("chance"), "times")
    threshold = max(0.5, refused.agg(F.percentile("chance", F.lit(1 - FALSE_ALARMS), F.col("times"))).first()[0])
    return model.transform(with_features(proposals.where("not known"))).where(chance > threshold).select("row", "start", "end", "kind")


def document_personal_data(spark, tables_dir: str) -> DataFrame:
    """Counts of confirmed spans per document, with their digest, and all spans as text."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *(sp.count(F.col("confirmed"), i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
                        F.sha2(sp.written(F.col("confirmed"), KINDS), 256).alias("base_sha256"),
                        sp.written(F.col("spans"), KINDS).alias("spans"))
