"""Tag hierarchies whose few shared entries stand for very many paths."""

from __future__ import annotations

from pyspark.sql import functions as F

from mundart.operators import taxonomy as tx

SCHEMA = "catalog_pos int, tag_id long, tag_abbrev string, tag_name string, tag_gene int, tag_ebene_id long, children_ids string"


def shared_levels(spark, levels, last="{999,0}"):
    """Two entries a level, both with both entries of the next level as children, and one entry that no root reaches.

    The last level names ``last``: child 999, which is missing, and the first root, which closes a cycle.
    """
    rows = [(2 * d + side, 10 * d + side, f"T{d}{'ab'[side]}" if d else None, None, d, None,
             f"{{{10 * d + 10},{10 * d + 11}}}" if d + 1 < levels else last) for d in range(levels) for side in (0, 1)]
    return spark.createDataFrame([*rows, (2 * levels, 555, "lost", None, 3, None, "{777}")], SCHEMA)


def test_vocabulary_and_children_need_no_paths(spark):
    levels = 21  # over four million paths
    catalog = shared_levels(spark, levels)
    resolved = tx.resolve_children(tx.taxonomy_edges(catalog), catalog)
    reached = tx.reached_entries(tx.taxonomy_roots(catalog), resolved)
    assert sorted(r.catalog_pos for r in reached.collect()) == list(range(2 * levels))
    assert {r.tag_key for r in tx.tag_vocabulary(reached, catalog).collect()} == {
        "unknown", *(f"t{d}{side}" for d in range(1, levels) for side in "ab")}
    missing = tx.missing_children(resolved, reached, catalog).collect()
    assert {(r.parent_id, r.child_id) for r in missing} == {(200, 999), (201, 999)}
    allowed = {(r.parent_id, r.child_id) for r in tx.allowed_children(resolved, reached, catalog).collect()}
    assert allowed == {(10 * d + a, 10 * d + 10 + b) for d in range(levels - 1) for a in (0, 1) for b in (0, 1)} | {
        (200, 0), (201, 0)}


def test_more_than_a_million_paths_unfold(spark):
    catalog = shared_levels(spark, 20, last="{999}")
    resolved = tx.resolve_children(tx.taxonomy_edges(catalog), catalog)
    paths = tx.unfold(spark, tx.taxonomy_roots(catalog), resolved)
    counts = {r["depth"]: r["count"] for r in paths.groupBy((F.size("path") - 1).alias("depth")).count().collect()}
    assert counts == {d: 2 ** (d + 1) for d in range(20)}
