"""Annotation links, tag groups, tokenset definitions, feature structures and pointers.

A tokenset's tags and its members are joined only where a job's output
really is their product (``tokenset_tag_links``). Per-set and per-token
results are aggregated from the two sides separately and joined afterwards,
so a set with many members and many tags never multiplies out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mundart.functions import ordered_join
from mundart.operators.ordering import sequence_within
from mundart.schemas import TAG_GROUPS
from mundart.session import shuffled, sized_broadcast

LINK_COLUMNS = ["token_id", "annotation_id", "tag_id", "tag_name", "generation", "layer_id", "tag_seq"]


def _valid_tag_links(annotation_tags: DataFrame, tags: DataFrame, tag_layers: DataFrame) -> DataFrame:
    """annotation_tags rows whose tag exists and whose layer is known (null layers drop)."""
    return (annotation_tags
            .join(sized_broadcast(tags.select("tag_id", "tag_name", "generation")), "tag_id", "inner")
            .join(sized_broadcast(tag_layers.select("layer_id")), "layer_id", "left_semi"))


def token_tag_links(annotations: DataFrame, annotation_tags: DataFrame, tags: DataFrame,
                    tag_layers: DataFrame, timed: DataFrame) -> DataFrame:
    """One row per direct tag link on a timed token; repeated bridge rows repeat."""
    direct = (annotations.where(F.col("token_id").isNotNull()).select("annotation_id", "token_id")
              .join(timed.select("token_id"), "token_id", "left_semi"))
    return shuffled(direct).join(_valid_tag_links(annotation_tags, tags, tag_layers), "annotation_id").select(*LINK_COLUMNS)


def set_tag_links(annotations: DataFrame, annotation_tags: DataFrame, tags: DataFrame,
                  tag_layers: DataFrame) -> DataFrame:
    """Valid tag links of annotations that target a tokenset, before any member is attached."""
    on_sets = annotations.where(F.col("tokenset_id").isNotNull()).select("annotation_id", "tokenset_id")
    return on_sets.join(_valid_tag_links(annotation_tags, tags, tag_layers), "annotation_id").select(
        "tokenset_id", "annotation_id", "tag_id", "tag_name", "generation", "tag_seq")


def touched_tokensets(set_members: DataFrame, tokensets: DataFrame, timed: DataFrame) -> DataFrame:
    """Distinct (transcript, tokenset) pairs where an existing set holds a timed token."""
    return (set_members.select("tokenset_id", "token_id")
            .join(timed.select("token_id", "transcript_id"), "token_id")
            .join(tokensets.select("tokenset_id"), "tokenset_id", "left_semi")
            .select("transcript_id", "tokenset_id").distinct())


def member_tokens(set_members: DataFrame, tokens: DataFrame) -> DataFrame:
    """Bridge rows whose token exists, in any transcript and timed or not; repeats kept."""
    known = set_members.select("tokenset_id", "token_id").join(tokens.select("token_id"), "token_id", "left_semi")
    return shuffled(known)


def tokenset_tag_links(set_links: DataFrame, touched: DataFrame, members: DataFrame) -> DataFrame:
    """Each tag link of each touched set, once per member token (bridge repeats multiply)."""
    scope = touched.select("tokenset_id").distinct()
    return (set_links.join(scope, "tokenset_id", "left_semi").join(members, "tokenset_id")
            .select("tokenset_id", "annotation_id", "tag_id", "tag_name", "generation", "tag_seq", "token_id"))


def linked_sets(set_links: DataFrame, touched: DataFrame, members: DataFrame) -> DataFrame:
    """Touched sets with at least one valid link and one existing member: the sets of tokenset_tag_links."""
    scope = touched.select("tokenset_id").distinct()
    with_members = members.select("tokenset_id").distinct()
    return (set_links.select("tokenset_id").distinct()
            .join(scope, "tokenset_id", "left_semi").join(with_members, "tokenset_id", "left_semi"))


def tokenset_definitions(set_links: DataFrame, sets: DataFrame) -> DataFrame:
    """Per set: distinct non-empty tag names in code-point order (possibly empty)."""
    return (set_links.join(sets, "tokenset_id", "left_semi").groupBy("tokenset_id")
            .agg(F.sort_array(F.collect_set(F.nullif(F.col("tag_name"), F.lit("")))).alias("tag_names")))


def token_tokensets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Per member token: ascending distinct ids of its annotated sets."""
    return (members.join(sets, "tokenset_id", "left_semi").groupBy("token_id")
            .agg(F.sort_array(F.collect_set("tokenset_id")).alias("tokenset_ids")))


def set_first_links(set_links: DataFrame, members: DataFrame, sets: DataFrame) -> DataFrame:
    """Per set: the first (member token id, tag sequence) pair of its links.

    Every link meets every member, so the least pair in (token, sequence with
    nulls last) order is the least member with the least sequence.
    """
    first_token = members.join(sets, "tokenset_id", "left_semi").groupBy("tokenset_id").agg(
        F.min("token_id").alias("first_token_id"))
    first_seq = set_links.join(sets, "tokenset_id", "left_semi").groupBy("tokenset_id").agg(
        F.min("tag_seq").alias("first_tag_seq"))
    return shuffled(first_token).join(first_seq, "tokenset_id")


def token_tag_arrays(links: DataFrame) -> DataFrame:
    """Per (token, tag name): parallel lists of sequence, id, name and generation.

    Elements follow sequence order with nulls last, then tag id, then
    generation; repeats and null elements are kept.
    """
    item = F.struct(F.col("tag_seq").isNull().alias("n"), "tag_seq", "tag_id", "generation")
    grouped = links.groupBy("token_id", "tag_name").agg(F.sort_array(F.collect_list(item)).alias("_l"))
    return grouped.select(
        "token_id", "tag_name",
        F.transform("_l", lambda x: x["tag_seq"]).alias("tag_seqs"),
        F.transform("_l", lambda x: x["tag_id"]).alias("tag_ids"),
        F.transform("_l", lambda x: F.col("tag_name")).alias("tag_names"),
        F.transform("_l", lambda x: x["generation"]).alias("generations"),
    )


def token_tag_lists(arrays: DataFrame) -> DataFrame:
    """Per token: its tag groups ordered by first sequence (nulls last), then name."""
    first = F.get(F.col("tag_seqs"), 0)
    item = F.struct(first.isNull().alias("n"), first.alias("s"), "tag_name", "tag_seqs", "tag_ids", "generations")
    grouped = arrays.groupBy("token_id").agg(F.sort_array(F.collect_list(item)).alias("_l"))
    groups = F.transform("_l", lambda x: F.struct(
        x["tag_name"].alias("tag_name"), x["tag_seqs"].alias("tag_seqs"), x["tag_ids"].alias("tag_ids"),
        x["generations"].alias("generations")))
    return grouped.select("token_id", groups.alias("tags"), F.size("_l").cast("int").alias("n_groups"))


def enrich_tokens(timed: DataFrame, lists: DataFrame, sets_of_token: DataFrame) -> DataFrame:
    """Timed tokens with their tag groups and annotated set ids; empty lists when none."""
    empty_groups = F.array().cast(TAG_GROUPS)
    empty_ids = F.array().cast("array<bigint>")
    return (timed.select("token_id", "transcript_id", "speaker_id", "start_us", "end_us")
            .join(lists.select("token_id", "tags"), "token_id", "left")
            .join(sets_of_token, "token_id", "left")
            .select("token_id", "transcript_id", "speaker_id", "start_us", "end_us",
                    F.coalesce("tags", empty_groups).alias("tags"),
                    F.coalesce("tokenset_ids", empty_ids).alias("tokenset_ids")))


# --- validation against the taxonomy vocabulary -------------------------------------------------


def tag_candidates(arrays: DataFrame, definitions: DataFrame) -> DataFrame:
    """Direct (token) and set (tokenset) tag names with their owner."""
    direct = arrays.select(F.lit("token").alias("scope"), F.col("token_id").alias("owner_id"), "tag_name")
    on_sets = definitions.select(F.lit("tokenset").alias("scope"), F.col("tokenset_id").alias("owner_id"),
                                 F.explode("tag_names").alias("tag_name"))
    return direct.unionByName(on_sets)


def _accepted(names: DataFrame, vocabulary: DataFrame, how: str) -> DataFrame:
    keys = sized_broadcast(vocabulary.select(F.col("tag_key").alias("_key")))
    named = names.where(F.col("tag_name") != "")
    return named.join(keys, F.lower(named["tag_name"]) == keys["_key"], how)


def valid_tags(candidates: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Candidates whose non-empty name, lower-cased, is in the vocabulary; spelling kept."""
    return _accepted(candidates, vocabulary, "left_semi").select("scope", "owner_id", "tag_name")


def rejected_tags(candidates: DataFrame, vocabulary: DataFrame, words: DataFrame) -> DataFrame:
    """Non-empty candidate names outside the vocabulary; direct ones only on words."""
    direct = candidates.where(F.col("scope") == "token").join(
        words.select(F.col("token_id").alias("owner_id")), "owner_id", "left_semi")
    scoped = direct.unionByName(candidates.where(F.col("scope") == "tokenset"))
    return _accepted(scoped, vocabulary, "left_anti").select("scope", "owner_id", "tag_name")


def tokenset_features(touched: DataFrame, definitions: DataFrame, vocabulary: DataFrame,
                      prefix: str) -> DataFrame:
    """Feature structure of every touched (transcript, set) pair with an accepted name."""
    names = definitions.select("tokenset_id", F.explode("tag_names").alias("tag_name"))
    accepted = _accepted(names, vocabulary, "left_semi").groupBy("tokenset_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("tag_name")), lambda x: F.concat(F.lit("#"), x)),
                     " ").alias("feats"))
    return touched.join(accepted, "tokenset_id").select(
        "transcript_id", "tokenset_id",
        F.concat(F.lit("fs_tokenset_"), F.col("tokenset_id").cast("string")).alias("fs_id"),
        F.lit(f"{prefix}_tokenset_tags").alias("category"), "feats")


def token_features(words: DataFrame, lists: DataFrame, vocabulary: DataFrame, prefix: str) -> DataFrame:
    """Feature structure of each word's accepted direct tag groups, in group order."""
    groups = lists.select("token_id", F.posexplode("tags").alias("g", "group")).select(
        "token_id", "g", F.col("group.tag_name").alias("tag_name"))
    accepted = _accepted(groups, vocabulary, "left_semi").withColumn("_ref", F.concat(F.lit("#"), "tag_name"))
    feats = accepted.groupBy("token_id").agg(ordered_join("_ref", "g", " ").alias("feats"))
    return words.select("token_id", "transcript_id").join(feats, "token_id").select(
        "transcript_id", "token_id",
        F.concat(F.lit("fs_"), F.col("token_id").cast("string"), F.lit(f"_{prefix}")).alias("fs_id"),
        F.lit(f"{prefix}_tags").alias("category"), "feats")


def annotation_refs(words: DataFrame, features: DataFrame, sets_of_token: DataFrame, prefix: str) -> DataFrame:
    """Per word: its own feature pointer, then one pointer per annotated set; null when none."""
    own = features.select("token_id", F.lit(True).alias("_own"))
    rows = words.select("token_id", "transcript_id").join(own, "token_id", "left").join(
        sets_of_token, "token_id", "left")
    own_ref = F.when(F.col("_own"), F.array(F.concat(F.lit("#fs_"), F.col("token_id").cast("string"),
                                                      F.lit(f"_{prefix}"))))
    set_refs = F.transform(F.coalesce("tokenset_ids", F.array().cast("array<bigint>")),
                           lambda x: F.concat(F.lit("#fs_tokenset_"), x.cast("string")))
    refs = F.concat(F.coalesce(own_ref, F.array().cast("array<string>")), set_refs)
    return rows.select("token_id", "transcript_id", F.nullif(F.array_join(refs, " "), F.lit("")).alias("ana"))


def feature_declarations(set_features: DataFrame, word_features: DataFrame, first_links: DataFrame,
                         positions: DataFrame) -> DataFrame:
    """Each transcript's feature structures in declaration order, numbered by ``fs_pos``.

    Set features come first, by their first link (member token, then tag
    sequence with nulls last, then set id); word features follow in reading order.
    """
    sets = set_features.join(first_links, "tokenset_id", "left").select(
        "transcript_id", "fs_id", "category", "feats", F.lit(0).alias("_section"),
        F.col("first_token_id").alias("_k1"), F.col("first_tag_seq").isNull().alias("_k2"),
        F.col("first_tag_seq").cast("long").alias("_k3"), F.col("tokenset_id").alias("_k4"))
    words = word_features.join(positions.select("token_id", "token_pos"), "token_id").select(
        "transcript_id", "fs_id", "category", "feats", F.lit(1).alias("_section"),
        F.col("token_pos").cast("long").alias("_k1"), F.lit(False).alias("_k2"),
        F.lit(0).cast("long").alias("_k3"), F.col("token_id").alias("_k4"))
    ranked = sequence_within(sets.unionByName(words), ["transcript_id"], ["_section", "_k1", "_k2", "_k3", "_k4"],
                             pos="fs_pos", keep=["transcript_id", "fs_id", "category", "feats"])
    return ranked.select("transcript_id", F.col("fs_pos").cast("int"), "fs_id", "category", "feats")


# --- shapes built on tokensets and tag sequences ---------------------------------------------


def tokenset_members(tokensets: DataFrame, set_members: DataFrame, tokens: DataFrame,
                     positions: DataFrame) -> DataFrame:
    """Members of every tokenset: explicit sets from the bridge, range sets by reading order.

    A range set covers the timed tokens between its two ends (in either
    direction) when both ends are timed tokens of one transcript. Each range
    is expanded into its positions and equi-joined on (transcript, position),
    so the work is proportional to the members; ids are never compared as a range.
    """
    explicit = (tokensets.where(F.col("first_token_id").isNull() & F.col("last_token_id").isNull())
                .select("tokenset_id").join(set_members.select("tokenset_id", "token_id"), "tokenset_id")
                .join(tokens.select("token_id"), "token_id", "left_semi"))
    pos = positions.select("token_id", "transcript_id", "token_pos")
    a = pos.select(F.col("token_id").alias("first_token_id"), F.col("transcript_id").alias("_ta"),
                   F.col("token_pos").alias("_pa"))
    b = pos.select(F.col("token_id").alias("last_token_id"), F.col("transcript_id").alias("_tb"),
                   F.col("token_pos").alias("_pb"))
    ranges = (tokensets.where(F.col("first_token_id").isNotNull() & F.col("last_token_id").isNotNull())
              .join(a, "first_token_id").join(b, "last_token_id").where(F.col("_ta") == F.col("_tb")))
    spans = ranges.select("tokenset_id", F.col("_ta").alias("transcript_id"), F.explode(F.sequence(
        F.least("_pa", "_pb"), F.greatest("_pa", "_pb"))).alias("token_pos"))
    covered = spans.join(pos, ["transcript_id", "token_pos"]).select("tokenset_id", "token_id")
    return explicit.select("tokenset_id", "token_id").unionByName(covered).distinct()


def annotation_spans(members: DataFrame, positions: DataFrame, set_features: DataFrame) -> DataFrame:
    """One span per (transcript, set): its timed tokens in reading order and its feature pointer."""
    pos = positions.select("token_id", "transcript_id", "token_pos")
    rows = members.join(pos, "token_id").withColumn("_ref", F.concat(F.lit("#t"), F.col("token_id").cast("string")))
    spans = rows.groupBy("transcript_id", "tokenset_id").agg(
        ordered_join("_ref", "token_pos", " ").alias("target"), F.count(F.lit(1)).alias("n_tokens"))
    ana = set_features.select("transcript_id", "tokenset_id", F.concat(F.lit("#"), "fs_id").alias("ana"))
    return spans.join(ana, ["transcript_id", "tokenset_id"], "left")


def tag_chains(annotation_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """Distinct ordered tag sequences of annotations (per annotation and layer) with use counts."""
    named = annotation_tags.join(sized_broadcast(tags.select("tag_id", "tag_name")), "tag_id")
    item = F.struct(F.col("tag_seq").isNull().alias("n"), "tag_seq", "tag_id", "tag_name")
    chains = named.groupBy("annotation_id", "layer_id").agg(F.sort_array(F.collect_list(item)).alias("_l"))
    feats = F.array_join(F.transform("_l", lambda x: F.concat(F.lit("#"), x["tag_name"])), " ")
    chains = chains.select(feats.alias("feats"), F.size("_l").cast("int").alias("n_tags"))
    return chains.groupBy("feats").agg(F.first("n_tags").alias("n_tags"), F.count(F.lit(1)).alias("n_uses")).select(
        F.md5(F.col("feats")).alias("chain_id"), "feats", "n_tags", "n_uses")
