"""Per-transcript timelines and time pointers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mundart.functions import format_duration
from mundart.operators.ordering import sequence_within


def time_points(timed: DataFrame) -> DataFrame:
    """Distinct non-null start and end times of each transcript."""
    t = F.explode(F.array("start_us", "end_us")).alias("time_us")
    return timed.select("transcript_id", t).where(F.col("time_us").isNotNull()).distinct()


def timeline(points: DataFrame) -> DataFrame:
    """``TL_n`` ids numbered from 0 by ascending time within each transcript, and the time text."""
    numbered = sequence_within(points.select("transcript_id", "time_us"), ["transcript_id"], ["time_us"], pos="_n")
    return numbered.select(
        "transcript_id",
        F.concat(F.lit("TL_"), F.col("_n").cast("string")).alias("time_id"),
        "time_us",
        format_duration(F.col("time_us")).alias("absolute"),
    )


def with_pointers(rows: DataFrame, timeline: DataFrame) -> DataFrame:
    """``+ start_ref, end_ref``, pointing into the rows' own transcript's timeline; a null time gives no pointer.

    ``start_us`` and ``end_us`` are looked up one after the other by
    (transcript, time), and every row crosses the network once for each. So
    ``rows`` should be narrow; wide rows join the result by their id.
    """
    for end in ("start", "end"):
        times = timeline.select("transcript_id", F.col("time_us").alias(f"{end}_us"),
                                F.concat(F.lit("#"), F.col("time_id")).alias(f"{end}_ref"))
        rows = rows.join(times, ["transcript_id", f"{end}_us"], "left")
    return rows


def anchor_times(tokens: DataFrame, utterances: DataFrame) -> DataFrame:
    """The pointers of anchored tokens and utterances together, keyed by (transcript, item, item id)."""
    return tokens.select(
        "transcript_id", F.lit("token").alias("item"), F.col("token_id").alias("item_id"), "start_ref",
        "end_ref").unionByName(utterances.select(
            "transcript_id", F.lit("utterance").alias("item"), F.col("utt_no").cast("long").alias("item_id"),
            "start_ref", "end_ref"))
