"""Speaker details, published profiles and the labels shown on utterances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mundart.functions import strip_ws
from mundart.session import BROADCAST_ROW_LIMIT, is_small, sized_broadcast

# A speaker with more rows than this is joined apart from the others when labels are too many to broadcast.
HOT_ROWS = 1_000_000

NAME_PREFIX = "Informant"
UNKNOWN = "UNK"


def heard_speakers(timed: DataFrame) -> DataFrame:
    """Distinct non-null speakers of the timed tokens.

    The distinct is aggregated map-side first, so a speaker who says a large
    share of all tokens never lands whole in one task.
    """
    return timed.select("speaker_id").where(F.col("speaker_id").isNotNull()).distinct()


def speaker_details(speakers: DataFrame, persons: DataFrame, speaker_groups: DataFrame,
                    heard: DataFrame) -> DataFrame:
    """Code, sex flag, age group and birthplace of every heard speaker with a person."""
    scoped = speakers.join(heard, "speaker_id", "left_semi")
    return (
        scoped.join(sized_broadcast(persons.select("person_id", "is_female")), "person_id", "inner")
        .join(sized_broadcast(speaker_groups.select("group_id", "age_group")), "group_id", "left")
        .select("speaker_id", "code", "is_female", "age_group", "place_id")
    )


def speaker_profiles(details: DataFrame, name_prefix: str = NAME_PREFIX) -> DataFrame:
    """Pointer id, display name, sex and age of each speaker.

    A null code prints as ``None``, as the published files show it.
    """
    female = F.col("is_female")
    return details.select(
        "speaker_id",
        F.concat(F.lit("spk_"), F.col("speaker_id").cast("string")).alias("speaker_ref"),
        F.concat(F.lit(name_prefix + " "), F.coalesce("code", F.lit("None"))).alias("name"),
        F.when(female, "female").when(~female, "male").otherwise("not provided").alias("sex"),
        F.nullif(F.col("age_group"), F.lit("")).alias("age"),
        F.lit(None).cast("string").alias("note"),
    )


def speaker_label(c: Column) -> Column:
    """Stripped, tab-free label, ``UNK`` when absent or empty."""
    v = F.translate(strip_ws(c), "\t", " ")
    return F.coalesce(F.nullif(v, F.lit("")), F.lit(UNKNOWN))


def speaker_labels(profiles: DataFrame) -> DataFrame:
    """Per speaker: the sex, age and name labels of the corpus file."""
    return profiles.select(
        "speaker_id",
        speaker_label(F.col("sex")).alias("sex"),
        speaker_label(F.col("age")).alias("age"),
        speaker_label(F.col("name")).alias("name"),
    )


def with_speaker_labels(rows: DataFrame, profiles: DataFrame, speakers: DataFrame | None = None,
                        limit: int = BROADCAST_ROW_LIMIT, hot_rows: int = HOT_ROWS) -> DataFrame:
    """``+ sex, age, name`` on rows with a ``speaker_id``; ``UNK`` without a profile.

    ``speakers`` (the speaker table, one row per speaker) bounds the number
    of profiles, so the broadcast of the labels is proven on it. With more
    than ``limit`` of them, speakers with over ``hot_rows`` rows are found
    first. They are few, so their labels are broadcast and their rows stay
    where they are; only the rows of all others are dealt out by speaker.
    """
    labels = speaker_labels(profiles)
    if is_small(labels if speakers is None else speakers, limit):
        joined = rows.join(F.broadcast(labels), "speaker_id", "left")
    else:
        hot = rows.where("speaker_id IS NOT NULL").groupBy("speaker_id").agg(F.count(F.lit(1)).alias("_n")).where(
            F.col("_n") > hot_rows).select("speaker_id")
        hot = sized_broadcast(hot)
        # A null speaker has no label and would gather in one task as well.
        known = rows.where("speaker_id IS NOT NULL")
        joined = (known.join(hot, "speaker_id", "left_anti").join(labels, "speaker_id", "left")
                  .unionByName(known.join(hot, "speaker_id", "left_semi").join(
                      sized_broadcast(labels.join(hot, "speaker_id", "left_semi")), "speaker_id", "left"))
                  .unionByName(rows.where("speaker_id IS NULL"), allowMissingColumns=True))
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in ("sex", "age", "name")})


def utterance_speakers(utterances: DataFrame, profiles: DataFrame, speakers: DataFrame | None = None) -> DataFrame:
    """Speaker pointer and labels of every utterance."""
    rows = with_speaker_labels(utterances.select("transcript_id", "utt_no", "speaker_id"), profiles, speakers)
    return rows.select(
        "transcript_id", "utt_no",
        F.concat(F.lit("spk_"), F.col("speaker_id").cast("string")).alias("who"),
        "sex", "age", "name",
    )
