"""How groups of speakers differ: typical lemmas, shares of variants and shared dialect forms."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mundart.session import sized_broadcast

MILLION = 1_000_000


def group_keywords(tokens: DataFrame, labelled: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per age group and lemma: how often the group uses the lemma, compared with all other groups.

    ``tokens`` has ``speaker_id, lemma`` and ``labelled`` adds ``age`` to rows
    with a ``speaker_id``. ``score`` is the ratio of the two frequencies per
    million tokens, each plus one; it is high for lemmas typical of the group.
    Tokens are counted by speaker and lemma before labels are joined, so the
    join never sees one speaker's many tokens.
    """
    counts = labelled(tokens.groupBy("speaker_id", "lemma").agg(F.count(F.lit(1)).alias("n"))).groupBy(
        "age", "lemma").agg(F.sum("n").alias("freq"))
    everywhere = Window.partitionBy("lemma")
    sizes = labelled(tokens.groupBy("speaker_id").agg(F.count(F.lit(1)).alias("n"))).groupBy("age").agg(
        F.sum("n").alias("_size")).withColumn("_all", F.sum("_size").over(Window.partitionBy()))
    compared = counts.withColumn("rest_freq", F.sum("freq").over(everywhere) - F.col("freq")).join(
        F.broadcast(sizes), "age")  # one row per age group
    rest = F.col("_all") - F.col("_size")
    return compared.select(
        "age", "lemma", "freq", "rest_freq",
        (F.col("freq") * MILLION / F.col("_size")).alias("per_million"),
        F.when(rest > 0, F.try_divide(F.col("rest_freq") * MILLION, rest)).otherwise(0.0).alias("rest_per_million"),
    ).withColumn("score", (F.col("per_million") + 1) / (F.col("rest_per_million") + 1))


def variant_shares(tag_pairs: DataFrame, annotation_tags: DataFrame, annotations: DataFrame, set_members: DataFrame,
                   positions: DataFrame, labelled: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per linguistic feature, variant and speaker group (sex, age): the variant's share of the feature.

    ``tag_pairs`` (``parent_id, child_id``) says which variants a feature has.
    An annotation shows a variant when it carries both tags, and counts once
    in each group whose speakers say one of its tokens. Annotations are
    counted by the whole set of variants they show before anything is
    compared, so each is shuffled once.

    ``annotation_tags`` holds valid links only; ``set_members`` maps
    ``tokenset_id`` to ``token_id``; ``positions`` gives timed tokens their
    ``speaker_id``.
    """
    carried = annotation_tags.select("annotation_id", "tag_id").distinct()
    pairs = sized_broadcast(tag_pairs.select(F.col("parent_id").alias("feature_id"), F.col("child_id").alias("tag_id")))
    features = carried.withColumnRenamed("tag_id", "feature_id")
    shown = carried.join(pairs, "tag_id").join(features, ["annotation_id", "feature_id"]).groupBy(
        "annotation_id", "feature_id").agg(F.sort_array(F.collect_set("tag_id")).alias("variants"))

    said = positions.select("token_id", "speaker_id")
    group = ["sex", "age"]
    set_groups = labelled(set_members.join(said, "token_id").select("tokenset_id", "speaker_id").distinct()).select(
        "tokenset_id", *group).distinct()
    token_groups = labelled(annotations.select("annotation_id", "token_id").join(said, "token_id"))
    groups = token_groups.select("annotation_id", *group).unionByName(
        annotations.select("annotation_id", "tokenset_id").join(set_groups, "tokenset_id")
        .select("annotation_id", *group)).distinct()

    counts = shown.join(groups, "annotation_id").groupBy("feature_id", "variants", *group).agg(
        F.count(F.lit(1)).alias("n"))
    of_feature = Window.partitionBy("feature_id", *group)
    return counts.withColumn("n_feature", F.sum("n").over(of_feature)).select(
        "feature_id", F.explode("variants").alias("variant_id"), *group, "n", "n_feature").groupBy(
        "feature_id", "variant_id", *group).agg(
        F.sum("n").alias("n_uses"), F.first("n_feature").alias("n_feature")).withColumn(
        "share", F.col("n_uses") / F.col("n_feature"))


def dialect_similarity(words: DataFrame, speaker_places: DataFrame) -> DataFrame:
    """Per pair of places: how many standard words both have, and for how many their dialect forms agree.

    ``words`` has ``speaker_id, text_in_ortho`` (the standard word) and
    ``ortho`` (the dialect form); ``speaker_places`` maps ``speaker_id`` to
    ``place_id``. A place's form of a word is its most frequent one, ties by
    code point.

    Words known in exactly the same places are counted together first, so a
    pair of places is formed once for each distinct set of places, not for
    each word.
    """
    spoken = words.where((F.length("text_in_ortho") > 0) & (F.length("ortho") > 0)).groupBy(
        "speaker_id", "text_in_ortho", "ortho").agg(F.count(F.lit(1)).alias("n"))
    places = speaker_places.where(F.col("place_id").isNotNull()).select("speaker_id", "place_id")
    forms = spoken.join(places, "speaker_id").groupBy("place_id", "text_in_ortho", "ortho").agg(
        F.sum("n").alias("n")).groupBy("place_id", "text_in_ortho").agg(
        F.min_by("ortho", F.struct(-F.col("n"), "ortho")).alias("form"))
    alike = forms.groupBy("text_in_ortho", "form").agg(F.collect_list("place_id").alias("same"))
    by_word = alike.groupBy("text_in_ortho").agg(F.collect_list("same").alias("same"))
    sets = by_word.select(F.explode(F.concat(
        F.array(F.struct(F.flatten("same").alias("places"), F.lit(False).alias("is_same"))),
        F.transform("same", lambda s: F.struct(s.alias("places"), F.lit(True).alias("is_same"))))).alias("s")).select(
        F.sort_array("s.places").alias("places"), "s.is_same").where(F.size("places") > 1)
    distinct_sets = sets.groupBy("places", "is_same").agg(F.count(F.lit(1)).alias("n"))
    firsts = distinct_sets.select(F.posexplode("places").alias("i", "place_a"), "places", "is_same", "n")
    pairs = firsts.select("place_a", F.explode(F.slice("places", F.col("i") + 2, F.size("places"))).alias("place_b"),
                          "is_same", "n")
    return pairs.groupBy("place_a", "place_b").agg(
        F.sum(F.when(~F.col("is_same"), F.col("n"))).alias("n_common"),
        F.coalesce(F.sum(F.when(F.col("is_same"), F.col("n"))), F.lit(0)).cast("long").alias("n_same"),
    ).withColumn("similarity", F.col("n_same") / F.col("n_common"))
