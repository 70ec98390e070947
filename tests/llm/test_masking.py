"""Masking many, touching and overlapping spans, against plain string slicing."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from conntrail.llm.text_spans import mask_spans


def _masked(text, spans):
    out, at = [], 0
    for start, end in sorted(spans):
        if end > at:
            out += [text[at:start], "#"] if start >= at else []
            at = end
    return "".join(out) + text[at:]


def test_masked_texts(spark):
    draw, rows = random.Random(1), []
    for length in [0, 1, 50, 4_000] * 20:
        text = "".join(draw.choices("abcé😀 \n", k=length))
        starts = [draw.randrange(length) for _ in range(draw.choice([0, 1, 3, 600]))] if length else []
        spans = [(a, min(length, a + draw.choice([1, 2, 5, 40]))) for a in starts]
        rows.append((text, spans, _masked(text, spans)))
    df = spark.createDataFrame(rows, "text string, spans array<struct<start:int,end:int>>, want string")
    assert df.where(~mask_spans(F.col("text"), F.col("spans"), "#").eqNullSafe(F.col("want"))).count() == 0
