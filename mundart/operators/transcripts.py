"""Tokens, their times, reading order, utterances and transcript nodes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mundart.functions import first_non_empty, ordered_join, strip_ws
from mundart.operators.ordering import sequence_within
from mundart.schemas import TOKEN_COLUMNS
from mundart.session import shuffled, sized_broadcast

# A bracketed marker holding a lower-case "s" is a pause, e.g. ((1,5s)).
PAUSE_LETTER = "s"


def filter_transcripts(tokens: DataFrame, ids: DataFrame | Iterable[int]) -> DataFrame:
    """Tokens of the chosen transcripts.

    ``ids`` is a DataFrame with a ``transcript_id`` column, or a collection of
    ids. A semi join never repeats token rows, whatever the id list holds.
    """
    if not isinstance(ids, DataFrame):
        ids = tokens.sparkSession.createDataFrame([(int(i),) for i in set(ids)], "transcript_id long")
    chosen = sized_broadcast(ids.select("transcript_id").distinct())
    return shuffled(tokens.join(chosen, "transcript_id", "left_semi").select(*TOKEN_COLUMNS))


def timed_tokens(tokens: DataFrame, speech_events: DataFrame) -> DataFrame:
    """Tokens with the start and end of their speech event; tokens without one are dropped."""
    events = speech_events.select("event_id", "start_us", "end_us")
    return tokens.join(events, "event_id", "inner").select(*TOKEN_COLUMNS, "start_us", "end_us")


ORDER_KEYS = ("_k_start", "_k_seq", "_k_speaker")
# Columns the reading order needs; positions are computed on these alone.
KEY_COLUMNS = ("token_id", "transcript_id", "speaker_id", "token_seq", "start_us", "end_us")


def with_order_keys(timed: DataFrame) -> DataFrame:
    """Materialise the null-as-0 reading-order keys once, so every window over
    the reading order shares one sort."""
    return timed.withColumns({
        "_k_start": F.coalesce("start_us", F.lit(0)),
        "_k_seq": F.coalesce("token_seq", F.lit(0)),
        "_k_speaker": F.coalesce("speaker_id", F.lit(0)),
    })


def reading_order() -> list[Column]:
    """Reading order within a transcript: start, sequence and speaker with null as 0,
    then start and end with nulls last, then token id, which makes the order total."""
    return [*(F.col(k) for k in ORDER_KEYS), F.col("start_us").asc_nulls_last(),
            F.col("end_us").asc_nulls_last(), F.col("token_id")]


def timed_keys(tokens: DataFrame, speech_events: DataFrame, *extra: str) -> DataFrame:
    """The reading-order keys (and ``extra`` columns) of every timed token: a narrow projection of ``timed_tokens``."""
    keys = tokens.select("token_id", "transcript_id", "speaker_id", "token_seq", "event_id", *extra)
    return keys.join(speech_events.select("event_id", "start_us", "end_us"), "event_id").select(*KEY_COLUMNS, *extra)


def reading_positions(keys: DataFrame, utterances: bool = True, lines: str | None = None) -> DataFrame:
    """``token_id, transcript_id, speaker_id, start_us, end_us, token_pos[, utt_no]`` of timed tokens.

    ``keys`` holds the ``KEY_COLUMNS`` of timed tokens. Positions follow the
    reading order; ``utt_no`` starts at 0 and grows at every change of
    speaker, a null speaker being equal to another null. The work is split by
    ranges of the reading order, never by whole transcripts, so one very long
    transcript is numbered by many tasks. ``lines`` names a boolean column of
    ``keys``: only tokens for which it is true are returned, ``+ line_pos``,
    their place among such tokens of their transcript.
    """
    cols = ["token_id", "transcript_id", "speaker_id", "start_us", "end_us"]
    flags = [lines] if lines else []
    ranked = sequence_within(with_order_keys(keys.select(*KEY_COLUMNS, *flags)), ["transcript_id"], reading_order(),
                             pos="token_pos", run="utt_no" if utterances else None,
                             change_of="speaker_id" if utterances else None, rank="line_pos" if lines else None,
                             rank_of=lines, keep=cols + flags)
    cols = [*cols, F.col("token_pos").cast("int")]
    if lines:
        ranked = ranked.where(F.col(lines))
        cols.append("line_pos")
    if utterances:
        cols.append(F.col("utt_no").cast("int"))
    return ranked.select(*cols)


def order_tokens(timed: DataFrame) -> DataFrame:
    """``+ token_pos``: 0-based reading position within the transcript."""
    positions = reading_positions(timed, utterances=False).select("token_id", "token_pos")
    return timed.join(positions, "token_id")


def segment_utterances(timed: DataFrame) -> DataFrame:
    """``+ token_pos, utt_no``: a new utterance starts at every change of speaker.

    Positions are computed on the narrow key columns and joined back by the
    unique ``token_id``, so the wide token rows cross the network once.
    """
    return timed.join(reading_positions(timed).select("token_id", "token_pos", "utt_no"), "token_id")


def utterances(segmented: DataFrame, *extra: Column) -> DataFrame:
    """One row per utterance: speaker, start of its first token, end of its last token.

    ``max_by`` keeps the last token's end even when it is null or when an
    earlier token ends later. The grouping keys extend the transcript
    partitioning of the segmentation, so no new shuffle is needed. ``extra``
    adds further aggregates computed in the same pass.
    """
    return segmented.groupBy("transcript_id", "utt_no").agg(
        F.first("speaker_id").alias("speaker_id"),
        F.min_by("start_us", "token_pos").alias("start_us"),
        F.max_by("end_us", "token_pos").alias("end_us"),
        F.count(F.lit(1)).alias("n_tokens"),
        F.min("token_pos").alias("first_pos"),
        F.max("token_pos").alias("last_pos"),
        *extra,
    )


def with_spoken_word(rows: DataFrame) -> DataFrame:
    """``+ _word``: the stripped surface text of a token, null when empty."""
    word = strip_ws(first_non_empty(F.col("text_in_ortho"), F.col("ortho")))
    return rows.withColumn("_word", F.nullif(word, F.lit("")))


def utterance_text() -> Column:
    """Aggregate over rows with ``_word``: the utterance's words in reading order, '' if none."""
    return F.coalesce(ordered_join("_word", "token_pos", " "), F.lit("")).alias("text")


def surface_text(tokens: DataFrame) -> DataFrame:
    """``+ text``: the standard spelling when present, else the transcribed one, else ''."""
    return tokens.withColumn("text", first_non_empty(F.col("text_in_ortho"), F.col("ortho")))


def _marker_inner(t: Column) -> Column:
    return F.substring(t, 3, F.length(t) - 4)


def token_kind(t: Column, pos: Column, pause_letter: str = PAUSE_LETTER) -> Column:
    """Node kind from the unstripped surface text and the part of speech."""
    bracketed = t.startswith("((") & t.endswith("))")
    return (
        F.when(bracketed & _marker_inner(t).contains(pause_letter), "pause")
        .when(bracketed, "incident")
        .when(t == "(?)", "unclear")
        .when(pos == "PUNCT", "pc")
        .otherwise("w")
    )


def classify_tokens(tokens: DataFrame, pause_letter: str = PAUSE_LETTER) -> DataFrame:
    """``+ text, kind``: word, punctuation, pause, incident or unclear."""
    return surface_text(tokens).withColumn("kind", token_kind(F.col("text"), F.col("pos"), pause_letter))


def token_attributes(tokens: DataFrame, pause_letter: str = PAUSE_LETTER) -> DataFrame:
    """Transcript nodes: id, text, lemma, type, pause duration or incident description.

    ``lemma`` may arrive as an array, in which case its first element is used.
    """
    nodes = classify_tokens(tokens, pause_letter)
    t, kind = F.col("text"), F.col("kind")
    lemma = F.col("lemma")
    if dict(nodes.dtypes)["lemma"].startswith("array"):
        lemma = F.get(lemma, 0).cast("string")
    word = kind == "w"
    return nodes.select(
        "*",
        F.when(word | (kind == "pc"), F.concat(F.lit("t"), F.col("token_id").cast("string"))).alias("xml_id"),
        F.when(word, strip_ws(t)).when(kind == "pc", t).alias("node_text"),
        F.when(word, F.nullif(lemma, F.lit(""))).alias("node_lemma"),
        F.when(word, F.nullif(F.col("pos"), F.lit(""))).alias("type"),
        F.when(kind == "pause", _marker_inner(t)).alias("duration"),
        F.when(kind == "incident", _marker_inner(t)).alias("description"),
    )


def first_tokens(timed: DataFrame, n: int) -> DataFrame:
    """``token_id, transcript_id, fetch_rank``: the first ``n`` timed tokens of each
    transcript in fetch order (start, then end, nulls last, then token id)."""
    keys = timed.select("token_id", "transcript_id", "start_us", "end_us")
    order = [F.col("start_us").asc_nulls_last(), F.col("end_us").asc_nulls_last(), F.col("token_id")]
    ranked = sequence_within(keys, ["transcript_id"], order, pos="_rank")
    return ranked.where(F.col("_rank") < n).select(
        "token_id", "transcript_id", (F.col("_rank") + 1).cast("int").alias("fetch_rank"))


def transcript_speakers(timed: DataFrame) -> DataFrame:
    """Sorted distinct speakers of each transcript; a null speaker is flagged, not listed."""
    return timed.groupBy("transcript_id").agg(
        F.sort_array(F.collect_set("speaker_id")).alias("speaker_ids"),
        F.max(F.col("speaker_id").isNull()).alias("has_null_speaker"),
    )
