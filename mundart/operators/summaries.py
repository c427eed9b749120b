"""Corpus profiles: counts per transcript, per speaker and per tag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mundart.session import sized_broadcast


def corpus_counts(timed: DataFrame, arrays: DataFrame, speakers_of: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per transcript: timed tokens, direct tag groups and speakers; plus the vocabulary size."""
    tokens = timed.groupBy("transcript_id").agg(F.count(F.lit(1)).alias("tokens"))
    groups = arrays.groupBy("token_id").agg(F.count(F.lit(1)).alias("_g")).join(
        timed.select("token_id", "transcript_id"), "token_id").groupBy("transcript_id").agg(
        F.sum("_g").alias("tag_groups"))
    per = (tokens.join(groups, "transcript_id", "left")
           .join(speakers_of.select("transcript_id", F.size("speaker_ids").cast("long").alias("speakers")),
                 "transcript_id", "left"))
    rows = per.select("transcript_id", F.inline(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit(0)).cast("long").alias("n"))
          for m in ("tokens", "tag_groups", "speakers")])))
    vocab = vocabulary.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(None).cast("long").alias("transcript_id"), F.lit("vocabulary").alias("metric"), "n")
    return rows.unionByName(vocab)


def speaker_talk_time(utterances: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per speaker (null as its own row): utterances, tokens, transcripts and timed speech.

    ``labelled`` maps ``speaker_id`` to ``sex, age, name``.
    """
    timed = F.col("start_us").isNotNull() & F.col("end_us").isNotNull() & (F.col("end_us") >= F.col("start_us"))
    totals = utterances.groupBy("speaker_id").agg(
        F.count(F.lit(1)).alias("n_utterances"), F.sum("n_tokens").cast("long").alias("n_tokens"),
        F.count_distinct("transcript_id").alias("n_transcripts"),
        F.coalesce(F.sum(F.when(timed, F.col("end_us") - F.col("start_us"))), F.lit(0)).cast("long").alias("talk_us"),
        F.count(F.when(~timed | timed.isNull(), 1)).alias("n_untimed"))
    return labelled(totals).select("speaker_id", "sex", "age", "name", "n_utterances", "n_tokens",
                                   "n_transcripts", "talk_us", "n_untimed")


def transcript_summary(tokens: DataFrame, timed_kinds: DataFrame, utterances: DataFrame, speakers_of: DataFrame,
                       word_features: DataFrame, set_features: DataFrame) -> DataFrame:
    """Per transcript with a timed token: tokens by kind, utterances, speakers, span, features."""
    kind = F.col("kind")
    timed = timed_kinds.groupBy("transcript_id").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        *[F.count(F.when(kind == k, 1)).alias(n) for k, n in (
            ("w", "n_words"), ("pc", "n_pc"), ("pause", "n_pauses"), ("incident", "n_incidents"),
            ("unclear", "n_unclear"))],
        F.min("start_us").alias("first_us"), F.max("end_us").alias("last_us"))
    every = tokens.groupBy("transcript_id").agg(F.count(F.lit(1)).alias("_all"))
    utts = utterances.groupBy("transcript_id").agg(F.count(F.lit(1)).alias("n_utterances"))
    words = word_features.groupBy("transcript_id").agg(F.count(F.lit(1)).alias("n_word_features"))
    sets = set_features.groupBy("transcript_id").agg(F.count(F.lit(1)).alias("n_set_features"))
    out = (timed.join(every, "transcript_id", "left").join(utts, "transcript_id", "left")
           .join(speakers_of.select("transcript_id", F.size("speaker_ids").cast("long").alias("n_speakers")),
                 "transcript_id", "left")
           .join(words, "transcript_id", "left").join(sets, "transcript_id", "left"))
    zero = F.lit(0).cast("long")
    return out.select(
        "transcript_id", "n_tokens", (F.col("_all") - F.col("n_tokens")).alias("n_untimed"), "n_words", "n_pc",
        "n_pauses", "n_incidents", "n_unclear", F.coalesce("n_utterances", zero).alias("n_utterances"),
        F.coalesce("n_speakers", zero).alias("n_speakers"), "first_us", "last_us",
        F.coalesce("n_word_features", zero).alias("n_word_features"),
        F.coalesce("n_set_features", zero).alias("n_set_features"))


def tag_frequency(tags: DataFrame, token_links: DataFrame, set_links: DataFrame, linked_sets: DataFrame,
                  touched: DataFrame, timed: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per tag: direct links, tokens, tokensets and transcripts using it; whether it is valid.

    Set usage is counted from (tag, set) pairs and the sets' transcripts, never
    from the product of a set's tags and members.
    """
    direct = token_links.groupBy("tag_id").agg(F.count(F.lit(1)).alias("n_token_links"),
                                               F.count_distinct("token_id").alias("n_tokens"))
    tag_sets = set_links.join(linked_sets, "tokenset_id", "left_semi").select("tag_id", "tokenset_id").distinct()
    sets = tag_sets.groupBy("tag_id").agg(F.count(F.lit(1)).alias("n_tokensets"))
    direct_docs = token_links.select("tag_id", "token_id").join(timed.select("token_id", "transcript_id"),
                                                                "token_id").select("tag_id", "transcript_id")
    set_docs = tag_sets.join(touched, "tokenset_id").select("tag_id", "transcript_id")
    docs = direct_docs.unionByName(set_docs).distinct().groupBy("tag_id").agg(
        F.count(F.lit(1)).alias("n_transcripts"))
    keys = sized_broadcast(vocabulary.select(F.col("tag_key").alias("_key")).withColumn("_valid", F.lit(True)))
    named = tags.select("tag_id", "tag_name")
    valid = named.join(keys, F.lower(named["tag_name"]) == keys["_key"], "left")
    zero = F.lit(0).cast("long")
    return (valid.join(direct, "tag_id", "left").join(sets, "tag_id", "left").join(docs, "tag_id", "left")
            .select("tag_id", "tag_name",
                    (F.coalesce("_valid", F.lit(False)) & (F.col("tag_name") != "")).alias("is_valid"),
                    *[F.coalesce(c, zero).alias(c) for c in ("n_token_links", "n_tokens", "n_tokensets",
                                                             "n_transcripts")]))


def turn_transitions(utterances: DataFrame) -> DataFrame:
    """Who speaks after whom: one row per (from speaker, to speaker) pair over the corpus.

    Each utterance is paired with the next one of its transcript by the key
    (transcript, utterance number), which is unique, so no transcript or
    speaker gathers in one task; the pair counts are combined map-side. The
    gap is the next utterance's start minus this one's end: negative values
    are overlapping speech, and a pair with a missing time has no gap.
    """
    following = utterances.select("transcript_id", (F.col("utt_no") - 1).alias("utt_no"),
                                  F.col("speaker_id").alias("to_speaker_id"), F.col("start_us").alias("_next"))
    pairs = utterances.select("transcript_id", "utt_no", F.col("speaker_id").alias("from_speaker_id"), "end_us") \
        .join(following, ["transcript_id", "utt_no"]) \
        .withColumn("_gap", F.col("_next") - F.col("end_us"))
    return pairs.groupBy("from_speaker_id", "to_speaker_id").agg(
        F.count(F.lit(1)).alias("n_transitions"),
        F.count_distinct("transcript_id").alias("n_transcripts"),
        F.count(F.when(F.col("_gap") < 0, 1)).alias("n_overlaps"),
        F.avg("_gap").alias("mean_gap_us"),
        F.min("_gap").alias("min_gap_us"),
        F.max("_gap").alias("max_gap_us"),
    )


# A measured pause reads like "1,5s" or "3s": seconds with an optional decimal comma or point.
MEASURED_PAUSE = r"^\s*([0-9]+(?:[,.][0-9]+)?)\s*s\s*$"


def pause_ms(duration: Column) -> Column:
    """Milliseconds of a measured pause text, null for descriptions such as "kurze Pause"."""
    seconds = F.nullif(F.regexp_extract(duration, MEASURED_PAUSE, 1), F.lit(""))
    return (F.replace(seconds, F.lit(","), F.lit(".")).try_cast("decimal(18,3)") * 1000).cast("long")


def pause_profile(nodes: DataFrame) -> DataFrame:
    """Per speaker (null as its own row): pause markers, how many carry a measured length,
    and the total, mean and longest measured pause in milliseconds.

    ``nodes`` are timed tokens with ``kind`` and ``duration`` (the marker's
    inner text). Counts are combined map-side, so a speaker with a large
    share of the corpus never gathers its rows in one task.
    """
    pauses = nodes.where(F.col("kind") == "pause").withColumn("_ms", pause_ms(F.col("duration")))
    return pauses.groupBy("speaker_id").agg(
        F.count(F.lit(1)).alias("n_pauses"),
        F.count("_ms").alias("n_measured"),
        F.coalesce(F.sum("_ms"), F.lit(0)).cast("long").alias("total_pause_ms"),
        F.avg("_ms").alias("mean_pause_ms"),
        F.max("_ms").alias("max_pause_ms"),
    )


def incident_frequency(labelled_nodes: DataFrame) -> DataFrame:
    """Frequency of each incident description (laughing, coughing and the like) by speaker sex and age.

    ``labelled_nodes`` are timed token nodes with ``kind``, ``description``,
    ``transcript_id`` and the speaker labels ``sex`` and ``age``. The counts
    are combined map-side before their shuffle.
    """
    incidents = labelled_nodes.where(F.col("kind") == "incident")
    return incidents.groupBy("description", "sex", "age").agg(
        F.count(F.lit(1)).alias("freq"), F.count_distinct("transcript_id").alias("n_transcripts"))


def dialect_variants(timed: DataFrame) -> DataFrame:
    """For each standard spelling, the dialect spellings transcribed for it.

    One row per (standard, dialect) pair of timed tokens whose standard
    spelling (``text_in_ortho``) and dialect spelling (``ortho``) are both
    non-empty, with the number of tokens and of distinct speakers. A null
    speaker is not counted as a speaker.
    """
    pairs = timed.where((F.length("text_in_ortho") > 0) & (F.length("ortho") > 0))
    return pairs.groupBy(F.col("text_in_ortho").alias("standard"), F.col("ortho").alias("dialect")).agg(
        F.count(F.lit(1)).alias("n_tokens"), F.count_distinct("speaker_id").alias("n_speakers"))


# Utterances are compared within stretches of this length; longer ones within stretches of twice, four times ... it.
OVERLAP_BUCKET_US = 30_000_000


def speaker_overlaps(utterances: DataFrame, bucket_us: int = OVERLAP_BUCKET_US) -> DataFrame:
    """Pairs of utterances of different speakers in one transcript that share time, with its length.

    Utterances without a positive span overlap nothing; a null speaker equals
    another null. An utterance has the level whose stretches are as long as
    itself, so it touches two of them at most, however late its end. It is filed
    at its own level and at those of longer utterances of its transcript. A
    pair meets at the level of its longer utterance, in the stretch where their
    shared time starts: no transcript is compared all against all, and no pair
    comes twice.
    """
    def stretch(time: Column, level: Column) -> Column:
        return F.floor(time / (F.lit(float(bucket_us)) * F.pow(F.lit(2.0), level)))

    length = F.col("end_us").cast("double") - F.col("start_us")
    level = F.greatest(F.ceil(F.log2(length / bucket_us)), F.lit(0)).cast("int")
    spans = utterances.where(F.col("end_us") > F.col("start_us")).select(
        "transcript_id", "utt_no", "speaker_id", "start_us", "end_us", level.alias("level"))
    levels = spans.select("transcript_id", F.col("level").alias("at")).distinct()
    filed = spans.join(levels, "transcript_id").where(F.col("at") >= F.col("level")).withColumn(
        "bucket", F.explode(F.sequence(stretch(F.col("start_us"), F.col("at")), stretch(F.col("end_us") - 1, F.col("at")))))
    a, b = (filed.select("transcript_id", "at", "bucket", *[F.col(c).alias(f"{c}_{side}") for c in (
        "utt_no", "speaker_id", "start_us", "end_us", "level")]) for side in "ab")
    start, end = F.greatest("start_us_a", "start_us_b"), F.least("end_us_a", "end_us_b")
    return a.join(b, ["transcript_id", "at", "bucket"]).where(
        (F.col("utt_no_a") < F.col("utt_no_b")) & (start < end) & (F.greatest("level_a", "level_b") == F.col("at"))
        & (stretch(start, F.col("at")) == F.col("bucket"))
        & ~F.col("speaker_id_a").eqNullSafe(F.col("speaker_id_b"))).select(
        "transcript_id", F.col("utt_no_a").cast("int").alias("utt_a"), F.col("utt_no_b").cast("int").alias("utt_b"),
        F.col("speaker_id_a").alias("speaker_a"), F.col("speaker_id_b").alias("speaker_b"),
        start.alias("start_us"), (end - start).alias("overlap_us"))
