"""The corpus as a bundle of tables with lazily derived DataFrames.

Each property is a DataFrame plan built from the tables when it is first read,
so a job only runs the parts its result needs, and Catalyst prunes columns and
pushes filters into the scans. Plans are lazy but for those that number rows
(``positions``, ``timeline``, ``feature_declarations`` and what builds on them)
and the unfolded taxonomy, which write a checkpoint when they are read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mundart.operators import annotations as an
from mundart.operators import speakers as spk
from mundart.operators import taxonomy as tx
from mundart.operators import timeline as tl
from mundart.operators import transcripts as tr
from mundart.operators import vertical as vt
from mundart.operators.tei import transcript_title
from mundart.functions import format_duration
from mundart.schemas import GROWING, TOKEN_COLUMNS
from mundart.session import forget_sizes, shuffled, work_root
from mundart.sources.tables import read_corpus_tables


def growing(build: Callable[[Corpus], DataFrame]) -> cached_property:
    """A property whose table grows with the corpus, so no join gathers it on the driver.

    The marks of the tables it is built from end at their joins. Without a
    mark of its own, Spark would judge it by the size of its compressed
    shuffle files and broadcast it while those are small.
    """
    return cached_property(wraps(build)(lambda corpus: shuffled(build(corpus))))


class Corpus:
    """Corpus tables plus every derived DataFrame the jobs share.

    ``prefix`` names the feature categories (``<prefix>_tags`` and
    ``<prefix>_tokenset_tags``) and ``corpus_id`` the vertical file's document.
    ``transcripts`` (a DataFrame with ``transcript_id``) limits the timed
    tokens, and so every transcript-level result, to the chosen transcripts;
    tokenset members and tag tables stay whole, so a chosen transcript's
    results equal those of a run over the whole corpus.
    """

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame], *, prefix: str = "ann",
                 corpus_id: str = "corpus", name_prefix: str = spk.NAME_PREFIX,
                 transcripts: DataFrame | None = None) -> None:
        self.spark = spark
        self.tables = {name: shuffled(table) if name in GROWING else table for name, table in tables.items()}
        self.prefix = prefix
        self.corpus_id = corpus_id
        self.name_prefix = name_prefix
        self.transcripts = transcripts
        forget_sizes(spark)

    def limited_to(self, transcripts: DataFrame) -> "Corpus":
        """The same corpus with its transcript-level results limited to ``transcripts``."""
        return Corpus(self.spark, self.tables, prefix=self.prefix, corpus_id=self.corpus_id,
                      name_prefix=self.name_prefix, transcripts=transcripts)

    @classmethod
    def from_parquet(cls, spark: SparkSession, corpus_dir: str, **options) -> "Corpus":
        return cls(spark, read_corpus_tables(spark, corpus_dir), **options)

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("tables", {})
        if name in tables:
            return tables[name]
        raise AttributeError(name)

    def settled(self, step: str) -> DataFrame:
        """The table ``step``, written once to the shared folder for all that builds on it.

        Annotation tables are joined several times on the way to a transcript.
        Were each use planned down to the corpus tables, one plan would hold
        them over and over, and it is the driver that keeps and compiles plans.
        """
        name = f"settled_{step}"
        if name not in self.__dict__:
            work_root(self.spark)
            self.__dict__[name] = shuffled(getattr(self, step).checkpoint())
        return self.__dict__[name]

    # --- tokens and utterances -------------------------------------------------------------

    @growing
    def chosen_tokens(self) -> DataFrame:
        """The tokens of the chosen transcripts (all tokens when none are chosen)."""
        if self.transcripts is None:
            return self.tokens
        return tr.filter_transcripts(self.tokens, self.transcripts)

    @growing
    def timed(self) -> DataFrame:
        return tr.timed_tokens(self.chosen_tokens, self.speech_events)

    @growing
    def positions(self) -> DataFrame:
        """Narrow: reading position and utterance number of every timed token."""
        return tr.reading_positions(tr.timed_keys(self.chosen_tokens, self.speech_events))

    @growing
    def segmented(self) -> DataFrame:
        """Timed tokens with ``token_pos`` and ``utt_no``; the wide rows join the positions once."""
        return self.chosen_tokens.select(*TOKEN_COLUMNS).join(
            self.positions.select("token_id", "start_us", "end_us", "token_pos", "utt_no"), "token_id")

    @growing
    def utterances(self) -> DataFrame:
        return tr.utterances(self.positions)

    @growing
    def nodes(self) -> DataFrame:
        """Every token as a transcript node (all tokens, timed or not)."""
        return tr.token_attributes(self.tokens)

    @growing
    def timed_nodes(self) -> DataFrame:
        """Timed tokens in reading order with their node attributes and time pointers."""
        return tr.token_attributes(self.anchored)

    @growing
    def transcript_speakers(self) -> DataFrame:
        return tr.transcript_speakers(self.timed)

    # --- speakers --------------------------------------------------------------------------

    @cached_property
    def speaker_details(self) -> DataFrame:
        return spk.speaker_details(self.speakers, self.persons, self.speaker_groups,
                                   spk.heard_speakers(self.timed))

    @cached_property
    def profiles(self) -> DataFrame:
        return spk.speaker_profiles(self.speaker_details, self.name_prefix)

    @growing
    def utterance_speakers(self) -> DataFrame:
        return spk.utterance_speakers(self.utterances, self.profiles, self.speakers)

    # --- timeline --------------------------------------------------------------------------

    @growing
    def time_points(self) -> DataFrame:
        return tl.time_points(self.timed)

    @growing
    def timeline(self) -> DataFrame:
        return tl.timeline(self.time_points)

    @growing
    def anchored(self) -> DataFrame:
        """Timed tokens with ``token_pos``, ``utt_no`` and time pointers."""
        return self.segmented.join(self.pointers.select("token_id", "start_ref", "end_ref"), "token_id")

    @growing
    def pointers(self) -> DataFrame:
        """Narrow: the time pointers of every timed token."""
        return tl.with_pointers(self.positions.select("token_id", "transcript_id", "start_us", "end_us"), self.timeline)

    @growing
    def anchored_utterances(self) -> DataFrame:
        """Utterances with pointers to the start of their first token and the end of their last."""
        return tl.with_pointers(self.utterances, self.timeline)

    @growing
    def anchor_times(self) -> DataFrame:
        return tl.anchor_times(self.pointers, self.anchored_utterances)

    # --- taxonomy --------------------------------------------------------------------------

    @cached_property
    def catalog(self) -> DataFrame:
        """The tag catalog; replaced by the catalog read from JSON when one is given."""
        return self.tag_catalog

    @cached_property
    def roots(self) -> DataFrame:
        return tx.taxonomy_roots(self.catalog)

    @cached_property
    def edges(self) -> DataFrame:
        return tx.taxonomy_edges(self.catalog)

    @cached_property
    def resolved_edges(self) -> DataFrame:
        return tx.resolve_children(self.edges, self.catalog)

    @cached_property
    def reached_entries(self) -> DataFrame:
        """Catalog entries that a root reaches; enough to validate tags, without unfolding any path."""
        return tx.reached_entries(self.roots, self.resolved_edges)

    @cached_property
    def taxonomy_paths(self) -> DataFrame:
        """Unfolded paths, which can be many more than the catalog has entries; kept cached."""
        return tx.unfold(self.spark, self.roots, self.resolved_edges).cache()

    @cached_property
    def taxonomy_nodes(self) -> DataFrame:
        return tx.expand_taxonomy(self.taxonomy_paths, self.catalog)

    @cached_property
    def occurrences(self) -> DataFrame:
        return tx.tag_occurrence_ids(self.taxonomy_nodes, self.catalog)

    def use_vocabulary(self, vocabulary: DataFrame) -> None:
        """Validate tags against ``vocabulary`` (``tag_key``), e.g. one read from a taxonomy file."""
        self.__dict__["vocabulary"] = vocabulary
        for derived in ("valid_tags", "rejected_tags", "set_features", "word_features", "settled_set_features",
                        "settled_word_features", "annotation_refs", "feature_declarations", "resolved_annotations",
                        "annotation_columns", "token_lines", "placed_token_lines"):
            self.__dict__.pop(derived, None)

    @cached_property
    def vocabulary(self) -> DataFrame:
        """Lower-cased tag names that annotations are validated against."""
        return tx.tag_vocabulary(self.reached_entries, self.catalog)

    # --- annotations -----------------------------------------------------------------------

    @growing
    def kinds(self) -> DataFrame:
        return tr.classify_tokens(self.tokens).select("token_id", "kind")

    @growing
    def words(self) -> DataFrame:
        """Timed tokens of kind w."""
        return tr.classify_tokens(self.timed).where(F.col("kind") == "w").select("token_id", "transcript_id")

    @growing
    def token_links(self) -> DataFrame:
        return an.token_tag_links(self.annotations, self.annotation_tags, self.tags, self.tag_layers, self.timed)

    @growing
    def set_links(self) -> DataFrame:
        return an.set_tag_links(self.annotations, self.annotation_tags, self.tags, self.tag_layers)

    @growing
    def touched(self) -> DataFrame:
        return an.touched_tokensets(self.set_members, self.tokensets, self.timed)

    @growing
    def members(self) -> DataFrame:
        return an.member_tokens(self.set_members, self.tokens)

    @growing
    def linked_sets(self) -> DataFrame:
        return an.linked_sets(self.set_links, self.settled("touched"), self.members)

    @growing
    def tokenset_tag_links(self) -> DataFrame:
        return an.tokenset_tag_links(self.set_links, self.touched, self.members)

    @growing
    def definitions(self) -> DataFrame:
        return an.tokenset_definitions(self.set_links, self.settled("linked_sets"))

    @growing
    def token_sets(self) -> DataFrame:
        return an.token_tokensets(self.members, self.settled("linked_sets"))

    @growing
    def tag_arrays(self) -> DataFrame:
        return an.token_tag_arrays(self.token_links)

    @growing
    def tag_lists(self) -> DataFrame:
        return an.token_tag_lists(self.tag_arrays)

    @growing
    def enriched(self) -> DataFrame:
        return an.enrich_tokens(self.timed, self.tag_lists, self.settled("token_sets"))

    @growing
    def candidates(self) -> DataFrame:
        return an.tag_candidates(self.tag_arrays, self.definitions)

    @growing
    def valid_tags(self) -> DataFrame:
        return an.valid_tags(self.candidates, self.vocabulary)

    @growing
    def rejected_tags(self) -> DataFrame:
        return an.rejected_tags(self.candidates, self.vocabulary, self.words)

    @growing
    def set_features(self) -> DataFrame:
        return an.tokenset_features(self.settled("touched"), self.definitions, self.vocabulary, self.prefix)

    @growing
    def word_features(self) -> DataFrame:
        return an.token_features(self.words, self.tag_lists, self.vocabulary, self.prefix)

    @growing
    def annotation_refs(self) -> DataFrame:
        return an.annotation_refs(self.words, self.settled("word_features"), self.settled("token_sets"), self.prefix)

    @growing
    def feature_declarations(self) -> DataFrame:
        first = an.set_first_links(self.set_links, self.members, self.settled("linked_sets"))
        return an.feature_declarations(self.settled("set_features"), self.settled("word_features"), first, self.positions)

    # --- vertical corpus -------------------------------------------------------------------

    @growing
    def vertical_nodes(self) -> DataFrame:
        """Unnumbered: frequency lists need no reading order."""
        return vt.vertical_nodes(tr.token_attributes(self.timed))

    @growing
    def resolved_annotations(self) -> DataFrame:
        declared = [self.settled(f).select("transcript_id", "fs_id", "category", "feats") for f in ("set_features", "word_features")]
        return vt.resolve_annotations(self.annotation_refs, declared[0].unionByName(declared[1]))

    @growing
    def annotation_columns(self) -> DataFrame:
        return vt.annotation_columns(self.resolved_annotations, self.prefix)

    @growing
    def token_lines(self) -> DataFrame:
        """Vertical columns of every corpus token (w and pc nodes).

        Times come straight from the microseconds: a timeline entry's text is
        the same formatting of the same value, so no timeline join is needed.
        """
        return self._token_lines(self.vertical_nodes)

    def _token_lines(self, nodes: DataFrame) -> DataFrame:
        tokens = nodes.where(F.col("kind").isin("w", "pc"))
        tokens = vt.with_annotation_columns(tokens, self.annotation_columns)
        rows = tokens.withColumns({
            "file_id": vt.transcript_file(F.col("transcript_id")),
            "tm_start": F.coalesce(format_duration(F.col("start_us")), F.lit(vt.DASH)),
            "tm_end": F.coalesce(format_duration(F.col("end_us")), F.lit(vt.DASH)),
        })
        return rows.withColumn("line", vt.token_line())

    @growing
    def line_positions(self) -> DataFrame:
        """Narrow: ``positions`` of the tokens with a vertical line, and ``line_pos`` among those of their file."""
        flagged = tr.token_attributes(self.chosen_tokens).withColumn("has_line", vt.has_token_line())
        return tr.reading_positions(tr.timed_keys(flagged, self.speech_events, "has_line"), lines="has_line")

    @growing
    def placed_token_lines(self) -> DataFrame:
        """``token_lines`` with ``utt_no``, ``token_pos`` and ``line_pos``."""
        tokens = self.chosen_tokens.select(*TOKEN_COLUMNS).join(self.line_positions.select(
            "token_id", "start_us", "end_us", "token_pos", "utt_no", "line_pos"), "token_id")
        return self._token_lines(vt.vertical_nodes(tr.token_attributes(tokens)))

    def vertical_lines(self) -> DataFrame:
        """All vertical lines, placed by ``vertical.LINE_ORDER``."""
        file_id = vt.transcript_file(F.col("transcript_id"))
        files = self.timed.select("transcript_id").distinct().select(
            file_id.alias("file_id"), vt.file_open(
                file_id, transcript_title(F.col("transcript_id"))).alias("open"))
        utts = spk.with_speaker_labels(self.utterances, self.profiles, self.speakers).select(
            file_id.alias("file_id"), "utt_no", vt.utterance_open(
                F.concat(F.lit("spk_"), F.col("speaker_id").cast("string")), F.col("sex"), F.col("age"),
                F.col("name"), format_duration(F.col("start_us")), format_duration(F.col("end_us"))).alias("open"))
        pauses = self.vertical_nodes.where(F.col("kind") == "pause").select(
            "token_id", file_id.alias("file_id"), vt.pause_line(F.col("duration")).alias("line"))
        nodes = self.token_lines.select("token_id", "file_id", "line").unionByName(pauses).join(
            self.positions.select("token_id", "utt_no", F.col("token_pos").alias("node_pos")), "token_id")
        return vt.document_lines(files, utts, nodes, self.corpus_id)

    def who_said_what(self) -> DataFrame:
        """One row per utterance: speaker labels, times and the text said."""
        utts = tr.utterances(tr.with_spoken_word(self.segmented), tr.utterance_text())
        return spk.with_speaker_labels(utts, self.profiles, self.speakers).select(
            "transcript_id", "utt_no", "speaker_id", "sex", "age", "name", "start_us", "end_us", "text")
