"""Reading the WebVTT subtitles of transcripts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mundart.sinks.subtitles import ESCAPES

VOICE = r"^<v ([^>]*)>"


def read_subtitles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cue of a folder's subtitle files: ``file_id, cue_no, start_ms, end_ms, name, text``.

    Cues are the blocks between empty lines, so a long file is read by many tasks.
    """
    blocks = spark.read.option("lineSep", "\n\n").option("pathGlobFilter", "*.vtt").text(folder).where(
        F.col("value").contains(" --> ")).select(
        F.col("_metadata.file_name").alias("file_id"), F.split("value", "\n", 3).alias("_lines"))
    times = F.transform(F.split(F.col("_lines")[1], "[:.]| --> "), lambda t: t.cast("long"))

    def ms(first: int) -> Column:
        return ((times[first] * 60 + times[first + 1]) * 60 + times[first + 2]) * 1000 + times[first + 3]
    name, text = F.regexp_extract(F.col("_lines")[2], VOICE, 1), F.regexp_replace(F.col("_lines")[2], VOICE, "")
    for plain, written in reversed(ESCAPES):
        name, text = (F.replace(c, F.lit(written), F.lit(plain)) for c in (name, text))
    return blocks.select("file_id", F.col("_lines")[0].cast("int").alias("cue_no"), ms(0).alias("start_ms"),
                         ms(4).alias("end_ms"), name.alias("name"), text.alias("text"))
