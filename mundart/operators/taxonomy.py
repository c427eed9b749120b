"""The tag hierarchy: roots, edges, child resolution, unfolding and naming.

The catalog is a graph: children can be shared by several parents, the same
tag id can stand on several layers, and a child list can lead back to an
ancestor. Unfolding follows every path from every root and repeats shared
subtrees; an edge that would revisit an entry already on its path is cut.
A few dozen shared entries can stand for millions of paths. Only jobs that
name every node of the unfolded tree follow the paths; what a tag may be called
or contain is decided on the entries that a root reaches, each visited once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mundart.session import sized_broadcast, work_root

DIGIT_RUN = r"([0-9]+)"
UNKNOWN_NAME = "UNKNOWN"
UNNAMED_LABEL = "Unnamed Tag"


def taxonomy_roots(catalog: DataFrame) -> DataFrame:
    """Generation-0 entries numbered by catalog position; repeated ids stay separate roots."""
    w = Window.orderBy("catalog_pos")
    return catalog.where(F.col("tag_gene") == 0).select(
        (F.row_number().over(w) - 1).cast("int").alias("root_no"), "catalog_pos", "tag_id")


def taxonomy_edges(catalog: DataFrame) -> DataFrame:
    """One edge per run of decimal digits in ``children_ids``, in order, repeats kept."""
    runs = F.regexp_extract_all(F.coalesce("children_ids", F.lit("")), F.lit(DIGIT_RUN), 1)
    return catalog.select(F.col("catalog_pos").alias("parent_pos"),
                          F.posexplode(runs).alias("child_ord", "child_text")).select(
        "parent_pos", F.col("child_ord").cast("int"), F.col("child_text").try_cast("long").alias("child_id"))


def resolve_children(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """``+ child_pos``: the first entry with the child's id on the parent's layer, else the first of all.

    Two null layers count as the same layer. Null when no entry has the id.
    """
    entries = sized_broadcast(catalog.select(F.col("catalog_pos").alias("_pos"), F.col("tag_id").alias("_id"),
                                             F.col("tag_ebene_id").alias("_layer")))
    parents = sized_broadcast(catalog.select(F.col("catalog_pos").alias("parent_pos"),
                                             F.col("tag_ebene_id").alias("parent_layer")))
    with_layer = edges.join(parents, "parent_pos", "left")
    cand = with_layer.join(entries, with_layer["child_id"] == entries["_id"], "left")
    same = F.when(F.col("_layer").eqNullSafe(F.col("parent_layer")), F.col("_pos"))
    return cand.groupBy("parent_pos", "child_ord", "child_id").agg(
        F.coalesce(F.min(same), F.min("_pos")).cast("int").alias("child_pos"))


_UNFOLD = """
WITH RECURSIVE node(path, catalog_pos, seen) MAX RECURSION LEVEL {levels} AS (
  SELECT array(root_no), catalog_pos, array(catalog_pos) FROM {roots}
  UNION ALL
  SELECT concat(n.path, array(e.child_ord)), e.child_pos, concat(n.seen, array(e.child_pos))
  FROM node n JOIN {edges} e ON e.parent_pos = n.catalog_pos
  WHERE e.child_pos IS NOT NULL AND NOT array_contains(n.seen, e.child_pos)
)
SELECT path, catalog_pos, seen FROM node LIMIT ALL
"""

# Levels of the hierarchy that one step of the search for reached entries goes down.
LEVELS = 8


def unfold(spark: SparkSession, roots: DataFrame, resolved: DataFrame) -> DataFrame:
    """Every path from a root: ``path`` (root number, then child positions), entry and visited entries.

    The edges are written once, as every level reads them again. A path never
    revisits an entry, so it has at most one level more than there are edges.
    The number of paths has no limit.
    """
    work_root(spark)
    edges = resolved.where(F.col("child_pos").isNotNull()).select("parent_pos", "child_ord", "child_pos").checkpoint()
    return spark.sql(_UNFOLD.replace("{levels}", str(edges.count() + 2)),
                     roots=roots.select("root_no", "catalog_pos"), edges=sized_broadcast(edges))


def reached_entries(roots: DataFrame, resolved: DataFrame) -> DataFrame:
    """``catalog_pos`` of every entry that some path from a root leads to, each once.

    A breadth-first search, some levels at a time: an entry is followed when it
    is first found and never again, so the work grows with the edges, however
    many paths they make. The catalog is a small dimension: one task holds the
    entries found, which saves a shuffle for each level.
    """
    work_root(roots.sparkSession)
    children = sized_broadcast(resolved.where(F.col("child_pos").isNotNull()).groupBy(
        F.col("parent_pos").alias("catalog_pos")).agg(F.collect_set("child_pos").alias("_children")).checkpoint())
    reached = roots.select(F.col("catalog_pos").cast("int").alias("catalog_pos"), F.lit(0).alias("_level")).coalesce(1)
    while True:
        for level in range(LEVELS):
            below = F.lit(level + 1).alias("_level")
            found = F.transform(F.coalesce("_children", F.array().cast("array<int>")),
                                lambda child: F.struct(child.alias("catalog_pos"), below))
            own = F.array(F.struct("catalog_pos", "_level"))
            followed = F.when(F.col("_level") == level, F.concat(own, found)).otherwise(own)
            reached = reached.join(children, "catalog_pos", "left").select(F.inline(followed)).groupBy("catalog_pos").agg(
                F.min("_level").alias("_level"))
        reached = reached.checkpoint()
        if reached.where(F.col("_level") == LEVELS).isEmpty():
            return reached.select("catalog_pos")
        # The last level found becomes the first to follow.
        reached = reached.select("catalog_pos", F.when(F.col("_level") == LEVELS, 0).otherwise(-1).alias("_level"))


def expand_taxonomy(paths: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per node: path, entry, tag id and depth; ordering by path gives pre-order."""
    ids = sized_broadcast(catalog.select("catalog_pos", "tag_id"))
    return paths.join(ids, "catalog_pos").select(
        "path", "catalog_pos", "tag_id", (F.size("path") - 1).cast("int").alias("depth"))


def taxonomy_cycle_edges(paths: DataFrame, resolved: DataFrame) -> DataFrame:
    """Edges cut because their child entry is already on the node's path (the node included)."""
    edges = sized_broadcast(resolved.where(F.col("child_pos").isNotNull()))
    cut = paths.join(edges, paths["catalog_pos"] == edges["parent_pos"]).where(
        F.array_contains("seen", F.col("child_pos")))
    return cut.select(F.col("path").alias("parent_path"), "child_ord", "child_id", "child_pos")


def missing_children(resolved: DataFrame, reached: DataFrame, catalog: DataFrame) -> DataFrame:
    """Child ids without a catalog entry, for parents among the ``reached`` entries."""
    reached = reached.withColumnRenamed("catalog_pos", "parent_pos")
    ids = catalog.select(F.col("catalog_pos").alias("parent_pos"), F.col("tag_id").alias("parent_id"))
    return (resolved.where(F.col("child_pos").isNull()).join(reached, "parent_pos", "left_semi")
            .join(ids, "parent_pos").select("parent_pos", "parent_id", "child_ord", "child_id"))


def tag_occurrence_ids(nodes: DataFrame, catalog: DataFrame) -> DataFrame:
    """``tag-<id>_<n>``, n counting each tag's nodes from 1 in path order; names with defaults."""
    names = sized_broadcast(catalog.select("catalog_pos", F.col("tag_abbrev"), F.col("tag_name").alias("_label")))
    w = Window.partitionBy("tag_id").orderBy("path")
    return nodes.join(names, "catalog_pos").select(
        "path", "tag_id",
        F.concat(F.lit("tag-"), F.col("tag_id").cast("string"), F.lit("_"),
                 F.row_number().over(w).cast("string")).alias("xml_id"),
        F.coalesce("tag_abbrev", F.lit(UNKNOWN_NAME)).alias("name"),
        F.coalesce("_label", F.lit(UNNAMED_LABEL)).alias("label"),
        "catalog_pos",
    )


def tag_vocabulary(reached: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct non-empty lower-cased names of the ``reached`` entries, which are those of the unfolded taxonomy."""
    names = catalog.join(reached, "catalog_pos", "left_semi").select(F.coalesce("tag_abbrev", F.lit(UNKNOWN_NAME)).alias("name"))
    return names.select(F.lower("name").alias("tag_key")).where(F.col("tag_key") != "").distinct()


def tag_library(occurrences: DataFrame) -> DataFrame:
    """One entry per tag: names of its first occurrence, occurrence and entry counts."""
    return occurrences.groupBy("tag_id").agg(
        F.min_by("name", "path").alias("name"), F.min_by("label", "path").alias("label"),
        F.min_by("xml_id", "path").alias("first_xml_id"), F.count(F.lit(1)).alias("n_occurrences"),
        F.count_distinct("catalog_pos").alias("n_entries"))


def allowed_children(resolved: DataFrame, reached: DataFrame, catalog: DataFrame,
                     wildcards: Iterable[int] = ()) -> DataFrame:
    """Which child tags the tag of each ``reached`` entry may take, cut cycle edges included, plus wildcards.

    Wildcards are a short literal list, expanded per parent with ``explode``.
    """
    reached = reached.withColumnRenamed("catalog_pos", "parent_pos")
    ids = sized_broadcast(catalog.select(F.col("catalog_pos").alias("parent_pos"), F.col("tag_id").alias("parent_id")))
    declared = (resolved.where(F.col("child_pos").isNotNull()).join(reached, "parent_pos", "left_semi")
                .join(ids, "parent_pos").select("parent_id", "child_id").distinct()
                .withColumn("is_wildcard", F.lit(False)))
    wild = [int(w) for w in dict.fromkeys(wildcards)]
    if not wild:
        return declared
    parents = declared.select("parent_id").distinct()
    extra = parents.select("parent_id", F.explode(F.array(*[F.lit(w).cast("long") for w in wild])).alias("child_id"))
    extra = extra.join(declared, ["parent_id", "child_id"], "left_anti").withColumn("is_wildcard", F.lit(True))
    return declared.unionByName(extra)


def misplaced_tags(annotation_tags: DataFrame, tags: DataFrame, roots: DataFrame, allowed: DataFrame,
                   known: DataFrame, wildcards: Iterable[int] = ()) -> DataFrame:
    """Annotation tags that stand where the hierarchy does not allow them.

    An annotation's tags on one layer form a sequence. A tag fits when it is a
    root or a wildcard, or when an earlier tag of its sequence may have it as
    a child. ``reason`` is ``unknown`` for tags outside the hierarchy (those not
    in ``known``), else ``misplaced``.

    For each sequence and tag, the first place of a tag that allows it is
    looked up by an equi-join, so tags are never compared pair by pair.
    """
    group = ["annotation_id", "layer_id"]
    order = Window.partitionBy(*group).orderBy(F.col("tag_seq").asc_nulls_last(), "tag_id")
    placed = annotation_tags.join(sized_broadcast(tags.select("tag_id")), "tag_id", "left_semi").select(
        *group, "tag_id", (F.row_number().over(order) - 1).cast("int").alias("place"))
    free = roots.select("tag_id").distinct()
    wild = [int(w) for w in dict.fromkeys(wildcards)]
    bound = placed.join(sized_broadcast(free), "tag_id", "left_anti").where(~F.col("tag_id").isin(wild))
    opened = placed.groupBy(*group, F.col("tag_id").alias("parent_id")).agg(F.min("place").alias("_from")).join(
        sized_broadcast(allowed.select("parent_id", "child_id")), "parent_id").groupBy(
        F.col("annotation_id").alias("_a"), F.col("layer_id").alias("_l"), "child_id").agg(F.min("_from").alias("_from"))
    same = ((F.col("annotation_id") == F.col("_a")) & F.col("layer_id").eqNullSafe(F.col("_l"))
            & (F.col("tag_id") == F.col("child_id")) & (F.col("_from") < F.col("place")))
    known = sized_broadcast(known.select("tag_id").distinct().withColumn("_known", F.lit(True)))
    return bound.join(opened, same, "left_anti").join(known, "tag_id", "left").select(
        *group, "place", "tag_id", F.when(F.col("_known"), "misplaced").otherwise("unknown").alias("reason"))
