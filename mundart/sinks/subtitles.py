"""WebVTT subtitles: one file per transcript, with a cue for every utterance that has text and a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mundart.operators.ordering import sequence_within

WHITE_SPACE = r"(?U)[\s\x{1c}-\x{1f}]+"
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def _escaped(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _clock(ms: Column) -> Column:
    return F.format_string("%02d:%02d:%02d.%03d", F.floor(ms / 3_600_000), F.floor(ms / 60_000) % 60,
                           F.floor(ms / 1000) % 60, ms % 1000)


def subtitle_cues(said: DataFrame) -> DataFrame:
    """Cues of all transcripts: ``transcript_id, cue_no, start_ms, end_ms, name, text``.

    ``said`` has one row per utterance with ``name``, ``text`` and its times.
    Utterances without text, or without a span of at least a millisecond from
    time 0 on, cannot be shown. Cues follow their start; ``cue_no`` counts them
    from 0.
    """
    rows = said.select("transcript_id", "utt_no", F.floor(F.col("start_us") / 1000).alias("start_ms"),
                       F.floor(F.col("end_us") / 1000).alias("end_ms"),
                       *[F.regexp_replace(c, WHITE_SPACE, " ").alias(c) for c in ("name", "text")])
    shown = rows.where((F.col("text") != "") & (F.col("start_ms") >= 0) & (F.col("end_ms") > F.col("start_ms")))
    # The texts go along: a join by number would have to put them together a second time.
    return sequence_within(shown, ["transcript_id"], ["start_ms", "utt_no"], pos="cue_no").drop("utt_no")


def subtitle_lines(cues: DataFrame) -> DataFrame:
    """``file_name, cue_no, text``: each file's header, then its cues, each closed by an empty line."""
    name = F.concat(F.lit("transcript_"), F.col("transcript_id").cast("string"), F.lit(".vtt")).alias("file_name")
    cue = F.concat(F.col("cue_no").cast("string"), F.lit("\n"), _clock(F.col("start_ms")), F.lit(" --> "),
                   _clock(F.col("end_ms")), F.lit("\n<v "), _escaped(F.col("name")), F.lit(">"),
                   _escaped(F.col("text")), F.lit("\n"))
    heads = cues.where(F.col("cue_no") == 0).select(name, F.lit(-1).cast("long").alias("cue_no"),
                                                    F.lit("WEBVTT\n").alias("text"))
    return heads.unionByName(cues.select(name, F.col("cue_no").cast("long"), cue.alias("text")))
