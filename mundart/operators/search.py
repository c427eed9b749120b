"""Corpus search: frequency lists and concordances over the vertical corpus's tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mundart.operators.ordering import prefix_sums
from mundart.session import sized_broadcast

# Successive tokens that one task looks at together.
BLOCK = 4096
LEXICON_ATTRIBUTES = ["word", "lc", "lemma", "pos", "tagset", "feats"]
SPEAKER_LEXICON_ATTRIBUTES = ["lc", "lemma", "tagset", "feats"]


def lowercase_attribute(tokens: DataFrame) -> DataFrame:
    """``+ lc``: the word lower-cased with full Unicode rules."""
    return tokens.withColumn("lc", F.lower("word"))


def _long_form(tokens: DataFrame, attributes: Sequence[str], keep: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])
    return tokens.select(*keep, F.inline(pairs))


def attribute_lexicon(tokens: DataFrame, attributes: Sequence[str] = LEXICON_ATTRIBUTES,
                      by: Sequence[str] = ()) -> DataFrame:
    """Frequency and file count of every value of every attribute, optionally split by ``by``.

    Counting is aggregated map-side, so a value carried by most tokens (such
    as the dash of an empty column) never gathers its rows in one task.
    """
    values = _long_form(tokens, attributes, ["file_id", *by])
    return values.groupBy("attribute", "value", *by).agg(
        F.count(F.lit(1)).alias("freq"), F.count_distinct("file_id").alias("n_files"))


def corpus_positions(tokens: DataFrame, files: DataFrame, doc: str = "transcript_id",
                     lines: DataFrame | None = None) -> DataFrame:
    """``+ corpus_pos``: the 0-based position of each token among the corpus's token lines.

    ``tokens`` has ``doc`` and ``line_pos``, the token's place within its file;
    ``files`` has ``doc, file_id`` and places the files in ``file_id`` order. A
    token's position is its place plus the token count of all earlier files.
    ``lines`` has one row with ``doc`` for each token; counting these saves
    computing the wide ``tokens`` twice.
    """
    counts = (tokens if lines is None else lines).groupBy(doc).agg(F.count(F.lit(1)).alias("_n"))
    offsets = prefix_sums(files.select(doc, "file_id").join(counts, doc), ["file_id"], {"_before": F.col("_n")})
    placed = tokens.join(sized_broadcast(offsets.select(doc, "_before")), doc)
    return placed.withColumn("corpus_pos", (F.col("_before") + F.col("line_pos")).cast("long")).drop("_before")


def with_context(positions: DataFrame, hit: Column, width: int, block: int = BLOCK) -> DataFrame:
    """Rows where ``hit`` holds, ``+ left, right``: up to ``width`` words on each side within the file.

    The corpus is cut into blocks of successive positions. Tokens near the
    edge of a block are repeated in the next one, so each hit finds its context
    in its own block: a long file is spread over many tasks, and each token
    crosses the network about once.
    """
    own, size = F.floor(F.col("corpus_pos") / max(block, width)), max(block, width)
    blocks = F.sequence(F.floor((F.col("corpus_pos") - width) / size), F.floor((F.col("corpus_pos") + width) / size))
    near = positions.withColumn("_hit", hit).withColumn("_block", F.explode(blocks)).withColumn(
        "_own", F.col("_block") == own)
    order = Window.partitionBy("_block").orderBy("corpus_pos")

    def side(first: int, last: int) -> Column:
        words = F.collect_list(F.struct("file_id", "word")).over(order.rowsBetween(first, last))
        return F.array_join(F.transform(F.filter(words, lambda x: x["file_id"] == F.col("file_id")),
                                        lambda x: x["word"]), " ")
    framed = near.select("*", side(-width, -1).alias("left"), side(1, width).alias("right"))
    return framed.where(F.col("_hit") & F.col("_own")).drop("_hit", "_block", "_own")


def concordance(positions: DataFrame, match: Column, width: int = 5, within: Column | None = None) -> DataFrame:
    """Hits of ``match`` with up to ``width`` words of context on each side, within a file.

    Context crosses utterances but never files. ``within`` restricts hits
    further by structure attributes (for example the speaker's sex).
    """
    framed = with_context(positions, match if within is None else (match & within), width)
    return framed.select(F.col("corpus_pos").alias("pos"), "file_id", "left", F.col("word").alias("hit"), "right")


def carries_tag(column: Column, tag: str) -> Column:
    """Whether a tagset or feats value includes ``#tag`` (parts split on ``|`` then spaces)."""
    parts = F.flatten(F.transform(F.split(column, r"\|"), lambda p: F.split(p, " ")))
    return F.array_contains(parts, F.lit("#" + tag))


def tag_concordance(positions: DataFrame, tag: str, width: int = 5) -> DataFrame:
    """Concordance of every token carrying ``tag`` directly, through a tokenset, or both."""
    direct, on_set = carries_tag(F.col("feats"), tag), carries_tag(F.col("tagset"), tag)
    via = F.when(direct & on_set, "both").when(direct, "direct").when(on_set, "set")
    framed = with_context(positions.withColumn("via", via), F.col("via").isNotNull(), width)
    return framed.select(F.col("corpus_pos").alias("pos"), "file_id", "left", F.col("word").alias("hit"), "right",
                         "via")
