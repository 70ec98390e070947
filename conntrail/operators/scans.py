"""Scanning sources by a sequential test of their first contacts.

A scanner's first contacts mostly fail, a normal host's mostly succeed. Each
failed one adds 1 to a source's score, each other subtracts 1; the test starts
again at -LIMIT and ends with a verdict at LIMIT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIMIT = 4
FAILED_STATES = ("S0", "REJ", "RSTOS0", "SH")
_STRETCH = 300  # seconds of one source's contacts that one task takes in order


def first_contacts(rows: DataFrame) -> DataFrame:
    """source_ip, destination_ip and first: when they first met, and whether that failed.

    It failed if all connections of that second did. The smallest ``first`` of
    two tables is that of both together, so tables can be merged. Rows without
    a time or an endpoint are left out.
    """
    used = rows.where("dt IS NOT NULL AND source_ip IS NOT NULL AND destination_ip IS NOT NULL")
    failed = F.coalesce(F.col("conn_state").isin(*FAILED_STATES), F.lit(False))
    return merge_contacts(used.select("source_ip", "destination_ip", F.struct(F.unix_seconds("dt").alias("t"), failed.alias("failed")).alias("first")))


def merge_contacts(contacts: DataFrame) -> DataFrame:
    """The first contact of every pair in a table that may hold several."""
    return contacts.groupBy("source_ip", "destination_ip").agg(F.min("first").alias("first"))


def _state(score: Column, contacts: Column, failed: Column, at: Column) -> Column:
    return F.struct(score.cast("int").alias("score"), contacts.cast("long").alias("contacts"), failed.cast("long").alias("failed"), at.cast("long").alias("at"))


def _step(state: Column, contact: Column) -> Column:
    """The test after one more contact; a verdict stands."""
    score = state["score"] + F.when(contact["failed"], 1).otherwise(-1)
    after = _state(F.when(score == -LIMIT, 0).otherwise(score), state["contacts"] + 1,
                   state["failed"] + contact["failed"].cast("int"), F.when(score == LIMIT, contact["t"]))
    return F.when(state["at"].isNotNull(), state).otherwise(after)


def _join(state: Column, outcomes: Column) -> Column:
    """The test after a whole stretch, whose outcome is known for every score before it."""
    outcome = F.element_at(outcomes, state["score"] + LIMIT)
    after = _state(outcome["score"], state["contacts"] + outcome["contacts"], state["failed"] + outcome["failed"], outcome["at"])
    return F.when(state["at"].isNotNull(), state).otherwise(after)


def detect_scanners(contacts: DataFrame) -> DataFrame:
    """source_ip, detected_at, contacts and failed of every source that the test finds scanning.

    Contacts are taken by time, then destination. Stretches of a source's time
    are tested apart from each other, from every possible score, and then put
    together, so a busy scanner is not one task.
    """
    zero = F.lit(0)
    parts = contacts.groupBy("source_ip", F.floor(F.col("first.t") / _STRETCH).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("first.t", "destination_ip", "first.failed"))).alias("list"))
    outcomes = F.transform(
        F.sequence(F.lit(1 - LIMIT), F.lit(LIMIT - 1)),
        lambda score: F.aggregate("list", _state(score, zero, zero, F.lit(None)), _step))
    tested = parts.select("source_ip", F.struct("part", outcomes.alias("outcomes")).alias("p")).groupBy("source_ip").agg(F.array_sort(F.collect_list("p")).alias("parts"))
    verdict = F.aggregate("parts", _state(zero, zero, zero, F.lit(None)), lambda state, part: _join(state, part["outcomes"]))
    return tested.select("source_ip", verdict.alias("v")).where("v.at IS NOT NULL").select(
        "source_ip", F.timestamp_seconds("v.at").alias("detected_at"), "v.contacts", "v.failed")
