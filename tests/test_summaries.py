"""Pause lengths parsed from marker text."""

from __future__ import annotations

from pyspark.sql import functions as F

from mundart.operators.summaries import pause_ms


def test_pause_text_to_milliseconds(spark):
    # Marker texts written for this test: measured pauses, descriptions and malformed ones.
    cases = [("1,5s", 1500), ("3s", 3000), (" 0,2 s ", 200), ("12.25s", 12250), ("0,0s", 0),
             ("hustet", None), ("kurze Pause", None), ("s", None), ("1,5", None), ("1,5s lang", None),
             ("", None), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "d string")
    got = [r[0] for r in df.select(pause_ms(F.col("d"))).collect()]
    assert got == [ms for _, ms in cases]
