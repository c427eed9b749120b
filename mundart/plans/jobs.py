"""One function per job; each takes a SparkSession and the corpus folder.

The corpus folder holds one Parquet file per table (``tokens.parquet``,
``speech_events.parquet`` and so on). Every function returns a lazy DataFrame
over the whole corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from mundart.corpus import Corpus
from mundart.plans import export as ex
from mundart.session import fresh_dir, shuffled
from mundart.sources import vertical as vert_in
from mundart.operators import annotations as an
from mundart.operators import search as se
from mundart.operators import sequences as sq
from mundart.operators import speakers as spk
from mundart.operators import summaries as sm
from mundart.operators import taxonomy as tx
from mundart.operators import validation as vd
from mundart.operators import transcripts as tr
from mundart.operators import variation as va
from mundart.operators import vertical as vt


def who_said_what(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Per utterance: speaker labels, start, end and the text said."""
    return Corpus.from_parquet(spark, corpus_dir).who_said_what()


def _corpus(spark: SparkSession, corpus_dir: str) -> Corpus:
    return Corpus.from_parquet(spark, corpus_dir)


def timed_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Tokens with their speech event's start and end; tokens without an event dropped."""
    return _corpus(spark, corpus_dir).timed


def order_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Reading position of every timed token within its transcript."""
    return _corpus(spark, corpus_dir).positions.select("token_id", "transcript_id", "token_pos")


def segment_utterances(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Utterance number of every timed token: a new one at each change of speaker."""
    return _corpus(spark, corpus_dir).positions.select("token_id", "transcript_id", "token_pos", "speaker_id",
                                                       "utt_no")


def utterances(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """One row per utterance with speaker, time span and token range."""
    return _corpus(spark, corpus_dir).utterances


def surface_text(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The text shown for each token."""
    return tr.surface_text(_corpus(spark, corpus_dir).tokens).select("token_id", "text")


def classify_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Node kind of each token: w, pc, pause, incident or unclear."""
    return _corpus(spark, corpus_dir).kinds


def token_attributes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each token as a transcript node."""
    return _corpus(spark, corpus_dir).nodes.select(
        "token_id", "transcript_id", "kind", "xml_id", F.col("node_text").alias("text"),
        F.col("node_lemma").alias("lemma"), "type", "duration", "description")


def filter_transcripts(spark: SparkSession, corpus_dir: str, ids) -> DataFrame:
    """Tokens of the chosen transcripts: ``ids`` is a DataFrame with ``transcript_id`` or a list of ids."""
    return tr.filter_transcripts(_corpus(spark, corpus_dir).tokens, ids)


def first_tokens(spark: SparkSession, corpus_dir: str, n: int = 1000) -> DataFrame:
    """The first n timed tokens of each transcript in fetch order."""
    return tr.first_tokens(_corpus(spark, corpus_dir).timed, n).select("token_id", "transcript_id", "fetch_rank")


def transcript_speakers(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Distinct speakers of each transcript."""
    return _corpus(spark, corpus_dir).transcript_speakers


def speaker_details(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Code, sex flag, age group and birthplace of every heard speaker."""
    return _corpus(spark, corpus_dir).speaker_details


def speaker_profiles(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Published speaker profiles."""
    return _corpus(spark, corpus_dir).profiles


def utterance_speakers(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Speaker pointer and labels of every utterance."""
    return _corpus(spark, corpus_dir).utterance_speakers


def time_points(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Distinct times of each transcript."""
    return _corpus(spark, corpus_dir).time_points


def timeline(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Numbered, formatted timeline of each transcript."""
    return _corpus(spark, corpus_dir).timeline


def anchor_times(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Timeline pointers of tokens and utterances."""
    return _corpus(spark, corpus_dir).anchor_times


def token_tag_links(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Direct tag links of timed tokens."""
    return _corpus(spark, corpus_dir).token_links


def touched_tokensets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Tokensets holding a timed token, per transcript."""
    return _corpus(spark, corpus_dir).touched


def tokenset_tag_links(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Tag links of touched tokensets, once per member token."""
    return _corpus(spark, corpus_dir).tokenset_tag_links


def token_tag_arrays(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Direct tag links grouped by token and tag name."""
    return _corpus(spark, corpus_dir).tag_arrays


def token_tag_lists(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Ordered tag groups of each token."""
    return _corpus(spark, corpus_dir).tag_lists


def tokenset_definitions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Sorted distinct tag names of each annotated touched tokenset."""
    return _corpus(spark, corpus_dir).definitions


def token_tokensets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Annotated tokensets of each member token."""
    return _corpus(spark, corpus_dir).token_sets


def enrich_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Timed tokens with tag groups and tokenset ids."""
    return _corpus(spark, corpus_dir).enriched


def valid_tags(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Tag names the taxonomy accepts."""
    return _corpus(spark, corpus_dir).valid_tags


def rejected_tags(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Tag names the taxonomy rejects."""
    return _corpus(spark, corpus_dir).rejected_tags


def tokenset_features(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Feature structures of touched tokensets."""
    return _corpus(spark, corpus_dir).set_features


def token_features(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Feature structures of words' direct tags."""
    return _corpus(spark, corpus_dir).word_features


def reference_direct_tags(spark: SparkSession, corpus_dir: str, n: int = 1000) -> DataFrame:
    """Word features limited to each transcript's first n tokens in fetch order."""
    c = _corpus(spark, corpus_dir)
    first = tr.first_tokens(c.timed, n).select("token_id")
    return c.word_features.join(first, "token_id", "left_semi")


def annotation_refs(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Analysis pointers of each word."""
    return _corpus(spark, corpus_dir).annotation_refs


def feature_declarations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Feature structures of each transcript in declaration order."""
    return _corpus(spark, corpus_dir).feature_declarations


def taxonomy_roots(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Root entries of the tag hierarchy."""
    return _corpus(spark, corpus_dir).roots


def taxonomy_edges(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Parent-child edges parsed from the child lists."""
    return _corpus(spark, corpus_dir).edges


def resolve_children(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The catalog entry standing for each edge's child."""
    return _corpus(spark, corpus_dir).resolved_edges


def expand_taxonomy(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The tag graph unfolded into one row per path."""
    return _corpus(spark, corpus_dir).taxonomy_nodes


def taxonomy_cycle_edges(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Edges cut because they lead back onto their own path."""
    c = _corpus(spark, corpus_dir)
    return tx.taxonomy_cycle_edges(c.taxonomy_paths, c.resolved_edges)


def missing_children(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Child ids of reached entries that the catalog lacks."""
    c = _corpus(spark, corpus_dir)
    return tx.missing_children(c.resolved_edges, c.reached_entries, c.catalog)


def tag_occurrence_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Unique ids, names and labels of the unfolded taxonomy's nodes."""
    return _corpus(spark, corpus_dir).occurrences.drop("catalog_pos")


def tag_vocabulary(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Lower-cased names accepted as tags."""
    return _corpus(spark, corpus_dir).vocabulary


def tag_library(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """One canonical entry per tag of the taxonomy."""
    return tx.tag_library(_corpus(spark, corpus_dir).occurrences)


def allowed_children(spark: SparkSession, corpus_dir: str, wildcards=()) -> DataFrame:
    """Child tags each reached tag may take, plus wildcard tags."""
    c = _corpus(spark, corpus_dir)
    return tx.allowed_children(c.resolved_edges, c.reached_entries, c.catalog, wildcards)


def vertical_nodes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Nodes of the vertical corpus with dashes for absent attributes."""
    return _corpus(spark, corpus_dir).vertical_nodes.select(
        "token_id", "transcript_id", "kind", "word", "lemma", "pos", "duration")


def resolve_annotations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each word's analysis pointers looked up in its transcript's declarations."""
    return _corpus(spark, corpus_dir).resolved_annotations


def annotation_columns(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Tokenset-tag and direct-tag columns of each corpus token."""
    c = _corpus(spark, corpus_dir)
    tokens = c.vertical_nodes.where(F.col("kind").isin("w", "pc")).select("token_id")
    return vt.with_annotation_columns(tokens, c.annotation_columns)


def resolve_times(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Time text of token and utterance pointers."""
    c = _corpus(spark, corpus_dir)
    return vt.resolve_times(c.anchor_times, c.timeline)


def vertical_token_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The seven vertical columns and the line of every corpus token."""
    return _corpus(spark, corpus_dir).token_lines.select("token_id", "file_id", *vt.COLUMNS[:5],
                                                           "tm_start", "tm_end", "line")


def lowercase_attribute(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Lower-case word form of every corpus token."""
    return _corpus(spark, corpus_dir).token_lines.select("token_id", "word", F.lower("word").alias("lc"))


def corpus_order(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Placement of each transcript's block of lines in the vertical file."""
    c = _corpus(spark, corpus_dir)
    return vt.file_placement(c.positions, c.vertical_nodes)


# --- exports: each run writes into a new folder below the session's work folder -----------------


def export_taxonomy(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the taxonomy file and return its features read back in document order."""
    return ex.export_taxonomy(_corpus(spark, corpus_dir), fresh_dir(spark, "taxonomy"))


def export_personography(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the corpus-wide speaker file and return its persons read back."""
    return ex.export_personography(_corpus(spark, corpus_dir), fresh_dir(spark, "speakers"))


def export_tei_transcripts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write one TEI file per transcript and return per-file counts."""
    return ex.export_tei_transcripts(_corpus(spark, corpus_dir), fresh_dir(spark, "tei"))


def export_subtitles(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write one subtitle file per transcript and return all cues read back."""
    return ex.export_subtitles(_corpus(spark, corpus_dir), fresh_dir(spark, "subtitles"))


def export_vertical_from_tables(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the vertical corpus straight from the tables and return its lines."""
    return ex.export_vertical(_corpus(spark, corpus_dir), os.path.join(fresh_dir(spark, "vertical"),
                                                                       ex.VERTICAL_FILE))


def export_corpus(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run the whole export into one new folder and list the written files."""
    return ex.export_corpus(_corpus(spark, corpus_dir), fresh_dir(spark, "export"))


def read_vertical(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Export the vertical corpus, then read it back as one row per token line."""
    path = os.path.join(fresh_dir(spark, "vertical"), ex.VERTICAL_FILE)
    ex.export_vertical(_corpus(spark, corpus_dir), path)
    return vert_in.read_vertical(spark, path)


def structure_ranges(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Export the vertical corpus, then give each structure its token range."""
    path = os.path.join(fresh_dir(spark, "vertical"), ex.VERTICAL_FILE)
    ex.export_vertical(_corpus(spark, corpus_dir), path)
    return vert_in.structure_ranges(spark, path)


def _token_positions(c: Corpus) -> DataFrame:
    """Corpus tokens with vertical columns, ``lc`` and their corpus position."""
    lines = c.line_positions
    files = ex.transcript_files(c, lines).select("transcript_id", F.col("file_name").alias("file_id"))
    return se.corpus_positions(se.lowercase_attribute(c.placed_token_lines), files, lines=lines)


def attribute_lexicon(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Frequency list of every token attribute value, with file counts."""
    c = _corpus(spark, corpus_dir)
    return se.attribute_lexicon(se.lowercase_attribute(c.token_lines))


def lexicon_by_speaker(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Frequency list of lemmas and tag values by speaker sex and age group."""
    c = _corpus(spark, corpus_dir)
    tokens = spk.with_speaker_labels(se.lowercase_attribute(c.token_lines), c.profiles, c.speakers)
    return se.attribute_lexicon(tokens, se.SPEAKER_LEXICON_ATTRIBUTES, by=["sex", "age"]).select(
        "attribute", "value", "sex", "age", "freq", "n_files")


def concordance(spark: SparkSession, corpus_dir: str, match=None, width: int = 5, within=None) -> DataFrame:
    """Tokens matching ``match`` (by default proper nouns) with their context words."""
    match = F.col("pos") == "PROPN" if match is None else match
    return se.concordance(_token_positions(_corpus(spark, corpus_dir)), match, width, within)


def tag_frequency(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Direct and tokenset use of every tag, and whether the taxonomy accepts it."""
    c = _corpus(spark, corpus_dir)
    return sm.tag_frequency(c.tags, c.token_links, c.set_links, c.linked_sets, c.touched, c.timed, c.vocabulary)


def most_used_valid_tag(spark: SparkSession, corpus_dir: str) -> str | None:
    """The valid tag on the most tokens, ties by smallest tag id."""
    top = (tag_frequency(spark, corpus_dir).where("is_valid")
           .orderBy(F.col("n_tokens").desc(), "tag_id").select("tag_name").first())
    return None if top is None else top.tag_name


def tag_concordance(spark: SparkSession, corpus_dir: str, tag: str | None = None, width: int = 5) -> DataFrame:
    """Every corpus token carrying ``tag`` (by default the most used valid tag) in context."""
    tag = most_used_valid_tag(spark, corpus_dir) if tag is None else tag
    return se.tag_concordance(_token_positions(_corpus(spark, corpus_dir)), tag or "", width)


def corpus_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Timed tokens, direct tag groups and speakers per transcript, and the vocabulary size."""
    c = _corpus(spark, corpus_dir)
    return sm.corpus_counts(c.timed, c.tag_arrays, c.transcript_speakers, c.vocabulary)


def speaker_talk_time(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Utterances, tokens, transcripts and speaking time per speaker."""
    c = _corpus(spark, corpus_dir)
    return sm.speaker_talk_time(c.utterances,
                                lambda rows: spk.with_speaker_labels(rows, c.profiles, c.speakers))


def turn_transitions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Transitions between consecutive utterances per speaker pair: counts, overlaps and gaps."""
    return sm.turn_transitions(_corpus(spark, corpus_dir).utterances)


def pause_profile(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pause markers per speaker with their measured lengths."""
    return sm.pause_profile(tr.token_attributes(_corpus(spark, corpus_dir).timed))


def incident_frequency(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Incident descriptions by speaker sex and age group."""
    c = _corpus(spark, corpus_dir)
    nodes = tr.token_attributes(c.timed).select("token_id", "transcript_id", "speaker_id", "kind", "description")
    return sm.incident_frequency(spk.with_speaker_labels(nodes, c.profiles, c.speakers))


def dialect_variants(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Dialect spellings of each standard spelling, with token and speaker counts."""
    return sm.dialect_variants(_corpus(spark, corpus_dir).timed)


def transcript_summary(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Profile of each transcript: kinds, utterances, speakers, span and features."""
    c = _corpus(spark, corpus_dir)
    kinds = tr.classify_tokens(c.timed)
    return sm.transcript_summary(c.tokens, kinds, c.utterances, c.transcript_speakers,
                                 c.settled("word_features"), c.settled("set_features"))


def validate_corpus_references(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count broken references and values per rule, writing the broken rows to a quarantine table."""
    c = _corpus(spark, corpus_dir)
    path = os.path.join(fresh_dir(spark, "quarantine"), "quarantine.parquet")
    vd.scan_unruled(c.tables)
    vd.broken_rows(c.tables).write.parquet(path)
    return vd.rule_counts(spark.read.parquet(path))


def speaker_overlaps(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pairs of utterances of different speakers that share time, with the length they share."""
    return sm.speaker_overlaps(_corpus(spark, corpus_dir).utterances)


def group_keywords(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Lemmas typical of each age group, compared with all other speakers."""
    c = _corpus(spark, corpus_dir)
    return va.group_keywords(c.vertical_nodes.where(F.col("kind").isin("w", "pc")),
                             lambda rows: spk.with_speaker_labels(rows, c.profiles, c.speakers))


def collocations(spark: SparkSession, corpus_dir: str, width: int = 5) -> DataFrame:
    """Pairs of lemmas that occur near each other, and how strongly they are associated."""
    c = _corpus(spark, corpus_dir)
    return sq.collocations(c.vertical_nodes.where(F.col("kind").isin("w", "pc")), width)


def dialect_similarity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How often speakers from two birthplaces render the same standard word alike."""
    c = _corpus(spark, corpus_dir)
    return va.dialect_similarity(tr.classify_tokens(c.timed).where(F.col("kind") == "w"), c.speaker_details)


def variant_shares(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How often each speaker group uses each variant of each annotated linguistic feature."""
    c = _corpus(spark, corpus_dir)
    links = shuffled(c.annotation_tags.join(c.tags, "tag_id", "left_semi").join(c.tag_layers, "layer_id", "left_semi"))
    members = an.tokenset_members(c.tokensets, c.set_members, c.tokens, c.positions)
    return va.variant_shares(tx.allowed_children(c.resolved_edges, c.reached_entries, c.catalog), links, c.annotations,
                             members, c.positions, lambda rows: spk.with_speaker_labels(rows, c.profiles, c.speakers))


def validate_tag_paths(spark: SparkSession, corpus_dir: str, wildcards=()) -> DataFrame:
    """Annotation tags that break the tag hierarchy, such as a variant without its feature."""
    c = _corpus(spark, corpus_dir)
    return tx.misplaced_tags(c.annotation_tags, c.tags, c.roots,
                             tx.allowed_children(c.resolved_edges, c.reached_entries, c.catalog),
                             c.catalog.join(c.reached_entries, "catalog_pos", "left_semi"),
                             wildcards)


def sequence_search(spark: SparkSession, corpus_dir: str, pattern=None,
                    within=("transcript_id", "utt_no")) -> DataFrame:
    """Token sequences that fit ``pattern``: by default an auxiliary and a verb at most five tokens later."""
    pattern = pattern or [sq.Step(F.col("pos") == "AUX"), sq.Step(F.lit(True), 0, 5), sq.Step(F.col("pos") == "VERB")]
    hits = sq.sequence_search(_token_positions(_corpus(spark, corpus_dir)), pattern, within)
    who = F.concat(F.lit("spk_"), F.col("speaker_id").cast("string")).alias("who")
    return hits.select("first_pos", "last_pos", "file_id", who, "hit")


def tokenset_members(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Member tokens of every tokenset, explicit and range sets alike."""
    c = _corpus(spark, corpus_dir)
    return an.tokenset_members(c.tokensets, c.set_members, c.tokens, c.positions)


def annotation_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each tokenset per transcript as a span of its tokens in reading order."""
    c = _corpus(spark, corpus_dir)
    members = an.tokenset_members(c.tokensets, c.set_members, c.tokens, c.positions)
    return an.annotation_spans(members, c.positions, c.set_features)


def tag_chains(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Library of the distinct ordered tag sequences used by annotations."""
    c = _corpus(spark, corpus_dir)
    return an.tag_chains(c.annotation_tags, c.tags)


def write_transcript_snapshots(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Save one snapshot per transcript and return the snapshots read back."""
    return ex.write_transcript_snapshots(_corpus(spark, corpus_dir), fresh_dir(spark, "snapshots"))


def convert_tei_to_vertical(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Export TEI transcripts and the speaker file, then convert them into the vertical corpus."""
    c = _corpus(spark, corpus_dir)
    tei_dir = fresh_dir(spark, "tei")
    ex.export_personography(c, tei_dir)
    ex.export_tei_transcripts(c, tei_dir)
    conversion = ex.TeiToVertical(spark, tei_dir, os.path.join(tei_dir, ex.SPEAKER_FILE), c.prefix, c.corpus_id)
    return conversion.write(os.path.join(fresh_dir(spark, "vertical"), ex.VERTICAL_FILE))
