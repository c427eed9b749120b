"""Tokens that follow each other: collocations and searches for sequences.

Both look a few places ahead of each token. A transcript is cut into blocks of
successive tokens for this, and the first tokens of a block are repeated at
the end of the block before, so a long transcript is spread over many tasks
and each token crosses the network about once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mundart.operators.ordering import sequence_within
from mundart.operators.transcripts import reading_order, with_order_keys
from mundart.session import sized_broadcast

BLOCK = 4096
NO_LEMMA = "-"


def with_blocks(tokens: DataFrame, position: str, ahead: int, block: int = BLOCK) -> DataFrame:
    """``+ _block, _own``: each token in its block, and once more in the block before if within ``ahead``.

    ``_own`` marks the row in the token's own block. ``ahead`` must not exceed ``block``.
    """
    if ahead > block:
        raise ValueError(f"looking {ahead} tokens ahead needs blocks of at least that many tokens")
    own = F.floor(F.col(position) / block)
    blocks = F.when(F.col(position) % block < ahead, F.array(own, own - 1)).otherwise(F.array(own))
    return tokens.withColumn("_block", F.explode(blocks)).withColumn("_own", F.col("_block") == own)


def collocations(tokens: DataFrame, width: int = 5, block: int = BLOCK) -> DataFrame:
    """Pairs of different lemmas that occur at most ``width`` places apart in a transcript.

    ``tokens`` are timed words and punctuation with ``lemma`` and the columns
    of the reading order. ``log_dice`` is 14 plus the binary logarithm of the
    Dice coefficient. Tokens without a lemma (``-``) keep their place but give
    no pair. Near pairs are counted map-side, so frequent lemmas gather
    nowhere.
    """
    keys = with_order_keys(tokens.select("token_id", "transcript_id", "speaker_id", "token_seq", "start_us",
                                         "end_us", "lemma"))
    placed = sequence_within(keys, ["transcript_id"], reading_order(), pos="place").select(
        "transcript_id", "place", "lemma")
    following = Window.partitionBy("transcript_id", "_block").orderBy("place")
    near = with_blocks(placed, "place", width, block).select(
        "lemma", "_own", F.array(*[F.lead("lemma", i).over(following) for i in range(1, width + 1)]).alias("_next"))
    pairs = near.where("_own").select("lemma", F.explode("_next").alias("other")).where(
        (F.col("lemma") != F.col("other")) & (F.col("lemma") != NO_LEMMA) & (F.col("other") != NO_LEMMA))
    counts = pairs.groupBy(F.least("lemma", "other").alias("lemma_a"), F.greatest("lemma", "other").alias("lemma_b")).agg(
        F.count(F.lit(1)).alias("n_pairs"))
    freqs = placed.groupBy("lemma").agg(F.count(F.lit(1)).alias("freq"))
    for side in "ab":
        counts = counts.join(sized_broadcast(freqs.select(F.col("lemma").alias(f"lemma_{side}"),
                                                          F.col("freq").alias(f"freq_{side}"))), f"lemma_{side}")
    dice = 2 * F.col("n_pairs") / (F.col("freq_a") + F.col("freq_b"))
    return counts.select("lemma_a", "lemma_b", "n_pairs", "freq_a", "freq_b", (14 + F.log2(dice)).alias("log_dice"))


@dataclass(frozen=True)
class Step:
    """``least`` to ``most`` successive tokens that all fulfil ``condition``."""

    condition: Column
    least: int = 1
    most: int = 1


def sequence_search(positions: DataFrame, pattern: Sequence[Step], within: Sequence[str] = ("transcript_id", "utt_no"),
                    block: int = BLOCK) -> DataFrame:
    """Every run of tokens that fits ``pattern``, as ``first_pos, last_pos, file_id, speaker_id, hit``.

    ``positions`` are the corpus's tokens with ``corpus_pos``, ``word`` and the
    columns that the conditions use. ``within`` names the columns of the
    structure that holds a match: the utterance by default. Matches may
    overlap; a run that fits in several ways is listed once.

    Each token looks at the longest run that the pattern allows. For every
    step it notes which of these tokens fulfil the condition, and then follows
    the steps, keeping all lengths matched so far.
    """
    longest = sum(step.most for step in pattern)
    if not pattern or longest < 1 or any(not 0 <= step.least <= step.most for step in pattern):
        raise ValueError("a pattern needs steps of 0 <= least <= most tokens, and at least one token in all")
    marks = [F.when(step.condition, "1").otherwise("0").alias(f"_fits{i}") for i, step in enumerate(pattern)]
    tokens = positions.select(*dict.fromkeys([*within, "corpus_pos", "file_id", "speaker_id", "word"]), *marks)
    ahead = Window.partitionBy(*within, "_block").orderBy("corpus_pos").rowsBetween(0, longest - 1)
    fits = [f"_fits{i}" for i in range(len(pattern))]
    runs = with_blocks(tokens, "corpus_pos", longest, block).withColumn(
        "_run", F.collect_list(F.struct("word", *fits)).over(ahead)).where("_own")
    if pattern[0].least:
        runs = runs.where(F.col("_fits0") == "1")

    lengths = F.array(F.lit(0))
    for step, name in zip(pattern, fits):
        lengths = _longer(lengths, F.array_join(F.col(f"_run.{name}"), ""), step)
    hits = runs.withColumn("_length", F.explode(lengths)).where(F.col("_length") > 0)
    words = F.slice("_run.word", 1, F.col("_length"))
    return hits.select(F.col("corpus_pos").alias("first_pos"),
                       (F.col("corpus_pos") + F.col("_length") - 1).alias("last_pos"),
                       "file_id", "speaker_id", F.array_join(words, " ").alias("hit"))


def _longer(lengths: Column, fits: Column, step: Step) -> Column:
    """The lengths reached from ``lengths`` by one more step; ``fits`` has a 1 for each token that may be taken."""
    def reached(length: Column) -> Column:
        free = F.length(F.regexp_extract(F.substring(fits, length + 1, F.lit(step.most)), "^1*", 0))
        return F.when(free >= step.least, F.sequence(length + step.least, length + free)).otherwise(
            F.array().cast("array<int>"))
    return F.array_distinct(F.flatten(F.transform(lengths, reached)))
