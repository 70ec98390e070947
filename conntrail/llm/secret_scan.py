"""Secret scans over content-addressed blobs with a ledger of past scans.

Every text is addressed by its SHA-256 digest. The ledger holds one row per
scanned (blob, rule set) with the findings, so a later run scans only blobs
and rule versions it has not seen and joins findings back to every row that
carries the blob, whatever its path or version.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conntrail.llm.text_spans import find_spans, ranked


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Raise ``version`` whenever the pattern changes, so
    that blobs scanned by the earlier version are scanned again."""

    kind: str
    pattern: str
    minimum: int
    group: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?+\x20*+[:=]\x20*+["']?+([A-Za-z0-9+/_.=-]++)""", 8, group=1),
    Rule("access", r"AKIA[A-Z0-9]++", 16),
    Rule("hex", r"[0-9a-f]{32,}+", 32),
    Rule("pem", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", 1),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}+", 40),
)
FINDINGS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _findings(text: Column, rule: Rule, rank: int) -> Column:
    spans = find_spans(text, rule.pattern)
    if rule.group:
        value = lambda s: F.regexp_extract(s["match"], rule.pattern, rule.group)
    else:
        value = lambda s: s["match"]
    return ranked(F.filter(spans, lambda s: F.char_length(value(s)) >= rule.minimum), rule.kind, rank)


def scan_unseen(documents: DataFrame, ledger: DataFrame | None = None, text: str = "text",
                rules: Sequence[Rule] = RULES) -> DataFrame:
    """New ledger rows for the blobs and rule versions that ``ledger`` lacks.

    Returns blob, rules (the rule versions scanned now) and found. Append them
    to the ledger; without one, everything is scanned. NULL text counts as
    empty, copies are scanned once, and an empty table gives no rows.
    """
    keys = F.array(*(F.lit(rule.key) for rule in rules))
    # Copies collapse before the shuffle, so a frequent blob costs one row a task.
    blobs = documents.select(_address(text).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    blobs = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    if ledger is None:
        blobs = blobs.withColumn("rules", keys)
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn(
            "rules", F.when(F.col("seen").isNull(), keys).otherwise(F.array_except(keys, "seen")))
    nothing = F.array().cast(FINDINGS)
    found = F.concat(*(
        F.when(F.array_contains("rules", rule.key), _findings(F.col("text"), rule, rank).cast(FINDINGS)).otherwise(nothing)
        for rank, rule in enumerate(rules)))
    return blobs.filter(F.size("rules") > 0).select("blob", "rules", found.alias("found"))


def _address(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def join_findings(documents: DataFrame, ledger: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents with ``_spans``, the findings of the current rule versions.

    Every input row stays, repeated and NULL keys included; a document without
    secrets has an empty array. Findings of other rules or versions are left out.
    """
    current = F.array(*(F.lit(rule.key) for rule in rules))
    # Only blobs with findings take part in the join; most have none.
    hits = (
        ledger.filter((F.size("found") > 0) & F.arrays_overlap("rules", current))
        .select("blob", F.explode("found").alias("span"), F.array_intersect("rules", current).alias("rules"))
        .filter(F.exists("rules", lambda rule: F.substring_index(rule, "@", 1) == F.col("span.kind")))
        .groupBy("blob").agg(F.collect_set("span").alias("_spans"))
    )
    hits = hits.withColumnRenamed("blob", "_hit")
    joined = documents.withColumn("_blob", _address(text)).join(hits, F.col("_blob") == F.col("_hit"), "left")
    return joined.withColumn("_spans", F.coalesce("_spans", F.array().cast(FINDINGS))).drop("_blob", "_hit")
