"""The token-per-line vertical corpus: nodes, columns, time text and line order.

A vertical file is ``<doc>`` > ``<file>`` > ``<u>`` > token lines and
``<pause/>`` lines. Token lines hold seven tab-separated columns: word, lemma,
pos, tagset (tokenset tags), feats (direct tags), start and end. The same
operators serve both routes to the file: straight from the tables, and from
TEI files read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mundart.functions import attribute_value, ordered_join, strip_ws, vertical_field
from mundart.operators.ordering import prefix_sums

DASH = "-"
COLUMNS = ["word", "lemma", "pos", "tagset", "feats", "tm_start", "tm_end"]


def has_token_line() -> Column:
    """Whether a node is a word or punctuation with non-blank text, which the vertical corpus gives a token line."""
    return F.col("kind").isin("w", "pc") & (F.coalesce(strip_ws(F.col("node_text")), F.lit("")) != "")


def vertical_nodes(nodes: DataFrame, key: str = "token_id") -> DataFrame:
    """Pauses, and words and punctuation with non-blank text; dashes for absent attributes.

    ``nodes`` has ``kind``, ``node_text``, ``node_lemma``, ``type`` and ``duration``.
    Incidents and unclear nodes are not part of the vertical corpus.
    """
    kind = F.col("kind")
    text = strip_ws(F.col("node_text"))
    token = kind.isin("w", "pc")
    kept = nodes.where((kind == "pause") | has_token_line())
    lemma = F.col("node_lemma")
    return kept.withColumns({
        "word": F.when(token, vertical_field(text)),
        "lemma": F.when(kind == "pc", DASH).when(kind == "w", F.when(lemma.isNull() | (lemma == " "), DASH)
                                                 .otherwise(lemma)),
        "pos": F.when(kind == "pc", DASH).when(kind == "w", F.coalesce("type", F.lit(DASH))),
        "duration": F.when(kind == "pause", F.col("duration")),
    })


def resolve_annotations(refs: DataFrame, declarations: DataFrame, doc: str = "transcript_id",
                        key: str = "token_id") -> DataFrame:
    """One row per analysis pointer that names a feature structure declared in the same document."""
    parts = F.filter(F.split(F.replace(F.col("ana"), F.lit("#"), F.lit("")), r"(?U)\s+"), lambda x: x != "")
    exploded = refs.where(F.col("ana").isNotNull()).select(doc, key, F.posexplode(parts).alias("ref_pos", "fs_id"))
    decl = declarations.select(doc, "fs_id", "category", "feats")
    return exploded.join(decl, [doc, "fs_id"], "inner").select(
        key, doc, F.col("ref_pos").cast("int"), "fs_id", "category", "feats")


def annotation_columns(resolved: DataFrame, prefix: str, key: str = "token_id") -> DataFrame:
    """Per node: tokenset-tag feats and direct-tag feats, each joined by ``|`` in pointer order."""
    def part(category: str) -> Column:
        return F.when(F.col("category") == category, F.col("feats"))
    staged = resolved.withColumns({"_set": part(f"{prefix}_tokenset_tags"), "_own": part(f"{prefix}_tags")})
    return staged.groupBy(key).agg(ordered_join("_set", "ref_pos", "|").alias("tagset"),
                                   ordered_join("_own", "ref_pos", "|").alias("feats"))


def with_annotation_columns(rows: DataFrame, columns: DataFrame, key: str = "token_id") -> DataFrame:
    """``+ tagset, feats`` with a dash where a node has none."""
    joined = rows.join(columns, key, "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(DASH)) for c in ("tagset", "feats")})


def resolve_times(anchors: DataFrame, timeline: DataFrame, doc: str = "transcript_id") -> DataFrame:
    """Pointer text to time text; unresolved: ``-`` for tokens, the bare pointer (or '') for utterances."""
    times = timeline.select(doc, "time_id", "absolute")
    out = anchors
    for end in ("start", "end"):
        bare = F.replace(F.col(f"{end}_ref"), F.lit("#"), F.lit(""))
        out = out.withColumn(f"_{end}_id", bare)
        t = times.select(doc, F.col("time_id").alias(f"_{end}_id"), F.col("absolute").alias(f"_{end}_abs"))
        out = out.join(t, [doc, f"_{end}_id"], "left")
        fallback = F.when(F.col("item") == "token", F.lit(DASH)).otherwise(F.coalesce(f"_{end}_id", F.lit("")))
        out = out.withColumn(end, F.coalesce(f"_{end}_abs", fallback))
    return out.select(doc, "item", "item_id", "start", "end")


def token_line(cols: dict[str, Column] | None = None) -> Column:
    """The seven columns joined by tabs, tab, CR and LF inside values made spaces."""
    return F.concat_ws("\t", *[vertical_field(F.coalesce(F.col(c), F.lit(""))) for c in COLUMNS])


def attr(name: str, value: Column) -> Column:
    """`` name="value"`` for a structure line."""
    return F.concat(F.lit(f' {name}="'), attribute_value(F.coalesce(value, F.lit(""))), F.lit('"'))


def utterance_open(who: Column, sex: Column, age: Column, name: Column, start: Column, end: Column) -> Column:
    return F.concat(F.lit("<u"), attr("who", who), attr("sex", sex), attr("age", age), attr("name", name),
                    attr("start", start), attr("end", end), F.lit(">"))


def file_open(file_id: Column, title: Column) -> Column:
    return F.concat(F.lit("<file"), attr("id", file_id), attr("title", title), F.lit(">"))


def pause_line(duration: Column) -> Column:
    return F.concat(F.lit("<pause"), attr("duration", duration), F.lit("/>"))


# The order of a vertical corpus's lines: the document's start, its files, its end.
LINE_ORDER = ["_doc", "file_id", "_section", "_utt", "_part", "_pos"]


def document_lines(file_rows: DataFrame, utterance_rows: DataFrame, node_rows: DataFrame,
                   corpus_id: str) -> DataFrame:
    """All lines of a vertical corpus, each with the ``LINE_ORDER`` columns that place it.

    ``file_rows``: ``file_id, open`` (the ``<file>`` line).
    ``utterance_rows``: ``file_id, utt_no, open`` (the ``<u>`` line).
    ``node_rows``: ``file_id, utt_no, node_pos, line`` (token or pause lines).
    Files are placed by ``file_id`` in code-point order.
    """
    def rows(df: DataFrame, utt: Column, pos: Column, *lines: tuple[int, int, Column]) -> DataFrame:
        """One row for each (section, part, line), from a single pass over ``df``."""
        each = F.array(*[F.struct(F.lit(section).alias("_section"), F.lit(part).alias("_part"), line.alias("line"))
                         for section, part, line in lines])
        return df.select("file_id", utt.cast("int").alias("_utt"), pos.cast("long").alias("_pos"),
                         F.explode(each).alias("_e")).select(
            F.lit(1).alias("_doc"), "file_id", "_e._section", "_utt", "_e._part", "_pos", "_e.line")
    zero = F.lit(0)
    ends = file_rows.sparkSession.range(2).select(
        (F.col("id") * 2).cast("int").alias("_doc"), F.lit("").alias("file_id"), zero.alias("_section"),
        zero.alias("_utt"), zero.alias("_part"), zero.cast("long").alias("_pos"),
        F.when(F.col("id") == 0, f'<doc id="{corpus_id}">').otherwise("</doc>").alias("line"))
    return (ends.unionByName(rows(file_rows, zero, zero, (0, 0, F.col("open")), (2, 0, F.lit("</file>"))))
            .unionByName(rows(utterance_rows, F.col("utt_no"), zero, (1, 0, F.col("open")), (1, 2, F.lit("</u>"))))
            .unionByName(rows(node_rows, F.col("utt_no"), F.col("node_pos"), (1, 1, F.col("line")))))


def file_placement(positions: DataFrame, nodes: DataFrame) -> DataFrame:
    """Where each transcript's lines lie in the vertical file, from its utterances and nodes alone.

    A file has a line for its start and end, two for each utterance and one
    for each node.
    """
    utterances = positions.groupBy("transcript_id").agg((F.max("utt_no") + 1).cast("long").alias("_utts"))
    lines = nodes.groupBy("transcript_id").agg(F.count(F.lit(1)).alias("_nodes"))
    files = utterances.join(lines, "transcript_id", "left").select(
        "transcript_id", transcript_file(F.col("transcript_id")).alias("file_id"),
        (2 + 2 * F.col("_utts") + F.coalesce("_nodes", F.lit(0))).alias("n_lines"))
    placed = prefix_sums(files, ["file_id"], {"_before": F.col("n_lines")}, rank="file_no")
    return placed.select("transcript_id", "file_id", F.col("file_no").cast("int"), "n_lines",
                         (F.col("_before") + 1).alias("first_line"))


def transcript_file(transcript_id: Column) -> Column:
    """The name of a transcript's file."""
    return F.concat(F.lit("transcript_"), transcript_id.cast("string"), F.lit(".xml"))
