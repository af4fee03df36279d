"""Secrets: checked rules, and weak parts of credentials that count only beside their counterparts.

An access identifier, a secret and an endpoint are each harmless or unclear alone, and so is a password or key
that is too short for its rule.  Within one scope of a text they make a usable credential.  An interval join over
scopes links complementary parts and reports the weak ones among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import spans as sp
from roadpulse.session import materialize
from roadpulse.sources import read_table

KINDS = ["assign", "access", "hex", "identifier", "secret", "endpoint"]
SCOPE = 300
"""Parts of one credential start at most so many characters apart."""

_ASSIGN = r"(?i:password|passwd|secret|token|api_?key)[\"']?+ *+[:=] *+[\"']?+[A-Za-z0-9+/_.=-]++"
_RULES = [
    (0, _ASSIGN, r"(?i)pass|secret|token|api"),
    (1, r"AKIA[A-Z0-9]++", "AKIA"),
    (2, r"(?:\G|(?<![0-9a-f]))[0-9a-f]{16,}+", "[0-9a-f]{16}"),
]
_PARTS = [
    (3, r"(?i:\b(?:access|client|account|key|user)[_ -]?(?:id|name)[\"']?+ *+[:=] *+[\"']?+)[A-Za-z0-9_.@-]++", r"(?i)(?:id|name)[\"']? *[:=]"),
    (4, r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_-]*[0-9])(?=[A-Za-z0-9+/_-]*[A-Z])(?=[A-Za-z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}+={0,2}", "[A-Za-z0-9+/_-]{20}"),
    (5, r"\b[a-z][a-z0-9+]{1,12}://[^\s\"'<>]++", "://"),
]
_ROLE = {0: "secret", 1: "identifier", 2: "secret", 3: "identifier", 4: "secret", 5: "endpoint"}
"""What each kind can be in a credential."""


def _passes(span):
    value = F.regexp_extract(span["match"], r"(?i)^(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?(.*)$", 1)
    return (F.when(span["kind"] == 0, F.length(value) >= 12).when(span["kind"] == 1, F.length(span["match"]) >= 18).otherwise(True))


def find_secrets(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """All secrets in each whole text.

    Reads ``doc_id`` and ``text``; a null text counts as an empty one.  Returns one row per row of
    ``documents``: ``doc_id``, ``confirmed`` (spans that the rules find) and ``spans`` (these and the weak parts
    that a counterpart stands near), both by start, then kind.  Places are code points, the end exclusive.
    """
    def all_of(patterns):
        return F.concat(*(sp.matches("text", pattern, kind, hint) for kind, pattern, hint in patterns))

    found = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .select("doc_id", all_of(_RULES).alias("ruled"), all_of(_PARTS).alias("parts"))
             .select("doc_id", F.filter("ruled", _passes).alias("confirmed"), F.concat(F.filter("ruled", lambda x: ~_passes(x)), "parts").alias("parts"))
             .select("doc_id", F.monotonically_increasing_id().alias("row"), "confirmed", "parts"))
    found = materialize(found)
    role = F.element_at(F.create_map(*(F.lit(x) for pair in _ROLE.items() for x in pair)), F.col("kind"))

    def each(spans: str) -> DataFrame:
        return found.where(F.size("parts") > 0).select("row", F.explode(spans).alias("p")).select("row", "p.*")

    weak = sp.with_meeting(each("parts"), each("confirmed"), "known").where("not known").drop("known")
    parts = (weak.withColumn("weak", F.lit(True)).unionByName(each("confirmed").withColumn("weak", F.lit(False)))
             .select("row", F.struct("kind", "start", "end", "match", "before", "after").alias("p"), "weak", role.alias("role"),
                     F.floor(F.col("start") / scope).alias("scope")))
    parts = materialize(parts)
    near = parts.select("row", F.col("p.start").alias("other"), F.col("role").alias("other_role"),
                        F.explode(F.sequence(F.col("scope") - 1, F.col("scope") + 1)).alias("scope"))
    complementary = (F.col("role") != F.col("other_role")) & ((F.col("role") == "secret") | (F.col("other_role") == "secret"))
    linked = (parts.where("weak").join(near, ["row", "scope"])
              .where(complementary & (F.abs(F.col("p.start") - F.col("other")) <= scope))
              .groupBy("row").agg(F.collect_set("p").alias("linked")))
    every = F.concat("confirmed", F.coalesce("linked", F.array().cast(sp.SPAN)))

    def in_order(spans):
        placed = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"))))
        return F.transform(placed, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))

    return found.join(linked, "row", "left").select("doc_id", in_order(F.col("confirmed")).alias("confirmed"), in_order(every).alias("spans"))


def document_secrets(spark, tables_dir: str) -> DataFrame:
    """Counts of confirmed secrets per document, with their digest, and all spans as text."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *(sp.count(F.col("confirmed"), i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:3])),
                        F.sha2(sp.written(F.col("confirmed"), KINDS), 256).alias("base_sha256"),
                        sp.written(F.col("spans"), KINDS).alias("spans"))
