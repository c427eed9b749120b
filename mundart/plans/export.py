"""Exports of a corpus to files, and the conversion of TEI files back to a vertical corpus.

Layout of a whole export (``export_corpus``)::

    <out>/taxonomy.xml          nested TEI feature system of the tag hierarchy
    <out>/tei/speakers.xml      corpus-wide speaker file (absent without profiles)
    <out>/tei/transcript_N.xml  one TEI transcript per transcript with a timed token
    <out>/corpus.vert           the vertical corpus, one text file

The vocabulary that tags are validated against is read back from the run's
own taxonomy file, so the transcripts always agree with the published tags.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mundart.corpus import Corpus
from mundart.operators import speakers as spk
from mundart.operators import tei
from mundart.operators import vertical as vt
from mundart.sinks.documents import document_digests, write_documents
from mundart.session import sized_broadcast, work_root
from mundart.sinks import snapshots as snapshots_out
from mundart.sinks import subtitles as subtitles_out
from mundart.sinks.lines import write_lines
from mundart.sources import snapshots as snapshots_in
from mundart.sources import subtitles as subtitles_in
from mundart.sources import tei as tei_in
from mundart.sources.lines import read_lines

TAXONOMY_FILE = "taxonomy.xml"
SPEAKER_FILE = "speakers.xml"
VERTICAL_FILE = "corpus.vert"
PROJECT = "Annotated speech corpus"
TRANSCRIPT_FILE = r"^transcript_(-?[0-9]+)\.xml$"
FRAGMENT_ORDER = ["_s", "_k1", "_k2", "_k3"]
# A transcript with more tokens is written by several tasks.
PIECE_TOKENS = 500_000


def _run_write(stats: DataFrame, out_dir: str, label: str) -> DataFrame:
    """Run a document write once, keeping its statistics as a hidden table beside the files."""
    path = os.path.join(out_dir, f"_{label}")
    stats.write.mode("overwrite").parquet(path)
    return stats.sparkSession.read.parquet(path)


def export_taxonomy(corpus: Corpus, out_dir: str) -> DataFrame:
    """Write ``taxonomy.xml`` and return its ``f`` elements read back in document order."""
    lines = tei.taxonomy_lines(corpus.occurrences, corpus.catalog, TAXONOMY_FILE, corpus.corpus_id)
    _run_write(write_documents(lines, out_dir, "file_name", ["_k"]), out_dir, "taxonomy")
    back = tei_in.taxonomy_features(tei_in.parse_xml_files(corpus.spark, os.path.join(out_dir, TAXONOMY_FILE),
                                                           {"f"}, strict=True))
    paths = corpus.occurrences.select("xml_id", "path")
    return back.join(paths, "xml_id", "left").select("pos", "path", "xml_id", "name", "label")


def export_personography(corpus: Corpus, out_dir: str) -> DataFrame:
    """Write the corpus-wide speaker file (none without profiles); return its persons read back."""
    spark = corpus.spark
    empty = spark.createDataFrame([], "speaker_ref string, name string, sex string, age string")
    if corpus.profiles.isEmpty():
        return empty
    lines = tei.personography_lines(corpus.profiles, SPEAKER_FILE)
    _run_write(write_documents(lines, out_dir, "file_name", ["_s", "_k"]), out_dir, "speakers")
    people = tei_in.parse_xml_files(spark, os.path.join(out_dir, SPEAKER_FILE), {"person"}, strict=True)
    return people.where(F.col("rec") == "person").select(
        F.col("xml_id").alias("speaker_ref"), "name", "sex", "age")


def transcript_files(corpus: Corpus, tokens: DataFrame | None = None) -> DataFrame:
    """``transcript_id, file_name`` of every transcript with one of ``tokens`` (by default a timed token)."""
    ids = (corpus.timed if tokens is None else tokens).select("transcript_id").distinct()
    return ids.select("transcript_id", vt.transcript_file(F.col("transcript_id")).alias("file_name"))


def transcript_fragments(corpus: Corpus, speaker_file: str, project: str) -> DataFrame:
    """The lines of all transcript files, placed by ``transcript_id`` and FRAGMENT_ORDER."""
    nodes = corpus.timed_nodes.join(corpus.annotation_refs.select("token_id", "ana"), "token_id", "left")
    return tei.transcript_fragments(corpus.feature_declarations, corpus.timeline, corpus.anchored_utterances, nodes,
                                    speaker_file, project)


def export_tei_transcripts(corpus: Corpus, out_dir: str, speaker_file: str = SPEAKER_FILE, project: str = PROJECT,
                           piece_tokens: int = PIECE_TOKENS) -> DataFrame:
    """Write ``transcript_N.xml`` per transcript; return one row of counts per written file.

    The file of a transcript with more than ``piece_tokens`` tokens is written
    in pieces of about as many lines, by several tasks.
    """
    fragments = transcript_fragments(corpus, speaker_file, project)
    long = corpus.chosen_tokens.groupBy("transcript_id").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > piece_tokens).select("transcript_id", F.lit(True).alias("_long"))
    piece = None
    if not long.isEmpty():
        fragments = fragments.join(sized_broadcast(long), "transcript_id", "left")
        piece = F.when(F.col("_long"), F.shiftleft(F.col("_s").cast("long"), 48) + F.expr(f"_at div {int(piece_tokens)}"))
    name = vt.transcript_file(F.col("transcript_id"))
    stats = _run_write(write_documents(fragments, out_dir, name, FRAGMENT_ORDER, tally=F.col("tally"),
                                       piece=piece), out_dir, "transcripts")
    number = F.regexp_extract("file_name", TRANSCRIPT_FILE, 1).cast("long")
    return stats.select(
        F.col("file_name").alias("file_id"), number.alias("transcript_id"), tei.transcript_title(number).alias("title"),
        *[F.coalesce(F.col("tallies")[k], F.lit(0)).cast("long").alias(c)
          for k, c in (("u", "n_utterances"), ("node", "n_nodes"), ("fs", "n_features"), ("when", "n_times"))])


def report_outdated_tei(corpus: Corpus, tei_dir: str, speaker_file: str = SPEAKER_FILE, project: str = PROJECT) -> DataFrame:
    """How the transcript files of ``tei_dir`` compare with what an export would write now; no file is touched.

    One row per file that the folder holds or an export would write:
    ``file_id`` and ``status``, the first that applies of ``orphaned`` (an
    export would write no such file), ``missing``, ``damaged`` (not
    well-formed), ``outdated`` (other content) and ``current``. Files are
    compared by digests that tasks compute while they stream the lines.
    """
    due = document_digests(transcript_fragments(corpus, speaker_file, project), vt.transcript_file(F.col("transcript_id")),
                           FRAGMENT_ORDER).withColumnsRenamed({"file_name": "file_id", "digest": "due"})
    held = tei_in.parse_xml_files(corpus.spark, tei_dir, set(), exclude=speaker_file).where(
        F.col("file_id").rlike(TRANSCRIPT_FILE)).select("file_id", "is_error", "digest")
    status = (F.when(F.col("due").isNull(), "orphaned").when(F.col("is_error").isNull(), "missing")
              .when(F.col("is_error"), "damaged").when(F.col("digest") != F.col("due"), "outdated").otherwise("current"))
    return due.join(held, "file_id", "full").select("file_id", status.alias("status"))


def export_subtitles(corpus: Corpus, out_dir: str) -> DataFrame:
    """Write ``transcript_N.vtt`` per transcript with something to show; return the cues read back."""
    lines = subtitles_out.subtitle_lines(subtitles_out.subtitle_cues(corpus.who_said_what()))
    _run_write(write_documents(lines, out_dir, "file_name", ["cue_no"]), out_dir, "subtitles")
    return subtitles_in.read_subtitles(corpus.spark, out_dir)


def export_vertical(corpus: Corpus, out_path: str) -> DataFrame:
    """Write the vertical corpus straight from the tables; return its lines read back."""
    write_lines(corpus.vertical_lines(), out_path, vt.LINE_ORDER)
    return read_lines(corpus.spark, out_path).select("line_no", "line")


def export_corpus(corpus: Corpus, out_dir: str) -> DataFrame:
    """The whole export in one run; one row per written file: kind, transcript id, file name."""
    spark = corpus.spark
    export_taxonomy(corpus, out_dir)
    corpus.use_vocabulary(tei_in.read_tag_vocabulary(spark, os.path.join(out_dir, TAXONOMY_FILE)))
    tei_dir = os.path.join(out_dir, "tei")
    people = export_personography(corpus, tei_dir)
    transcripts = export_tei_transcripts(corpus, tei_dir)
    write_lines(corpus.vertical_lines(), os.path.join(out_dir, VERTICAL_FILE), vt.LINE_ORDER)
    fixed = [("taxonomy", TAXONOMY_FILE), ("vertical", VERTICAL_FILE)]
    if not people.isEmpty():
        fixed.append(("speakers", SPEAKER_FILE))
    rows = spark.createDataFrame([(k, None, f) for k, f in fixed], "kind string, transcript_id long, file_name string")
    return rows.unionByName(transcripts.select(F.lit("transcript").alias("kind"), "transcript_id",
                                               F.col("file_id").alias("file_name")))


class TeiToVertical:
    """Conversion of a folder of TEI transcripts and a speaker file into a vertical corpus.

    The speaker file is skipped as a transcript; files that are not
    well-formed contribute no line at all and are listed in ``errors``.
    """

    def __init__(self, spark: SparkSession, tei_dir: str, speaker_path: str, prefix: str = "ann",
                 corpus_id: str = "corpus") -> None:
        self.spark = spark
        self.prefix = prefix
        self.corpus_id = corpus_id
        self.records = tei_in.parse_xml_files(spark, tei_dir, {"fs", "when", "node"},
                                              exclude=os.path.basename(speaker_path)).persist()
        self.speakers = tei_in.read_speakers(tei_in.parse_xml_files(spark, speaker_path, {"person"}))

    @property
    def files(self) -> DataFrame:
        return tei_in.scan_tei_files(self.records)

    @property
    def errors(self) -> DataFrame:
        return self.files.where(F.col("is_error")).select("file_id")

    def lines(self) -> DataFrame:
        """All vertical lines, placed by ``vertical.LINE_ORDER``."""
        files = self.files.where(~F.col("is_error"))
        timeline = tei_in.read_timeline(self.records)
        features = tei_in.read_features(self.records)
        nodes = tei_in.read_utterance_nodes(self.records)
        times = timeline.select("file_id", "time_id", "absolute")

        def resolve(df: DataFrame, ref: str, out: str, fallback) -> DataFrame:
            bare = F.replace(F.col(ref), F.lit("#"), F.lit(""))
            t = times.select("file_id", F.col("time_id").alias(f"_{out}"), F.col("absolute").alias(f"_{out}_abs"))
            df = df.withColumn(f"_{out}", bare).join(t, ["file_id", f"_{out}"], "left")
            return df.withColumn(out, F.coalesce(f"_{out}_abs", fallback(F.col(f"_{out}"))))

        utts = nodes.select("file_id", "utt_no", "who", "u_start", "u_end").distinct()
        utts = resolve(utts, "u_start", "start", lambda bare: F.coalesce(bare, F.lit("")))
        utts = resolve(utts, "u_end", "end", lambda bare: F.coalesce(bare, F.lit("")))
        utts = utts.withColumn("speaker_ref", F.replace(F.coalesce("who", F.lit("")), F.lit("#"), F.lit("")))
        labels = self.speakers.select("speaker_ref", *[spk.speaker_label(F.col(c)).alias(c)
                                                       for c in ("sex", "age", "name")])
        utts = utts.join(sized_broadcast(labels), "speaker_ref", "left").withColumns(
            {c: F.coalesce(F.col(c), F.lit(spk.UNKNOWN)) for c in ("sex", "age", "name")})
        utt_rows = utts.select("file_id", "utt_no", vt.utterance_open(
            F.col("speaker_ref"), F.col("sex"), F.col("age"), F.col("name"), F.col("start"), F.col("end"))
            .alias("open"))
        present = nodes.where(F.col("node_pos").isNotNull()).select(
            "file_id", "utt_no", "node_pos", "kind", F.col("text").alias("node_text"),
            F.col("lemma").alias("node_lemma"), "type", "duration", "ana", "start", "end")
        kept = vt.vertical_nodes(present)
        refs = kept.where(F.col("kind") == "w").select(
            "file_id", F.struct("file_id", "utt_no", "node_pos").alias("node"), "ana")
        resolved = vt.resolve_annotations(refs, features, doc="file_id", key="node")
        columns = vt.annotation_columns(resolved, self.prefix, key="node")
        tokens = vt.with_annotation_columns(
            kept.where(F.col("kind").isin("w", "pc")).withColumn("node", F.struct("file_id", "utt_no", "node_pos")),
            columns, key="node")
        tokens = resolve(tokens, "start", "tm_start", lambda bare: F.lit(vt.DASH))
        tokens = resolve(tokens, "end", "tm_end", lambda bare: F.lit(vt.DASH))
        token_rows = tokens.select("file_id", "utt_no", "node_pos", vt.token_line().alias("line"))
        pause_rows = kept.where(F.col("kind") == "pause").select(
            "file_id", "utt_no", "node_pos", vt.pause_line(F.col("duration")).alias("line"))
        file_rows = files.select("file_id", vt.file_open(F.col("file_id"), F.col("title")).alias("open"))
        return vt.document_lines(file_rows, utt_rows, token_rows.unionByName(pause_rows), self.corpus_id)

    def write(self, out_path: str) -> DataFrame:
        """Write the vertical corpus and return its lines read back."""
        write_lines(self.lines(), out_path, vt.LINE_ORDER)
        return read_lines(self.spark, out_path).select("line_no", "line")


def write_transcript_snapshots(corpus: Corpus, store: str) -> DataFrame:
    """Write one snapshot per transcript with timed tokens; return the snapshots read back."""
    lines = snapshots_out.snapshot_lines(corpus.enriched, corpus.transcript_speakers, corpus.settled("touched"),
                                         corpus.settled("definitions"))
    _run_write(snapshots_out.write_snapshots(lines, store), store, "snapshots")
    return snapshots_in.read_snapshots(corpus.spark, store)


def resume_snapshots(corpus: Corpus, store: str) -> DataFrame:
    """Recompute and rewrite only the transcripts whose snapshot is absent, unreadable or incomplete.

    The decision is checkpointed before any file changes, so rewriting does
    not alter it; complete snapshots are left untouched, byte for byte.
    """
    status = snapshots_in.snapshot_status(snapshots_in.snapshot_lines(corpus.spark, store))
    complete = status.where("complete").select("transcript_id")
    expected = corpus.timed.select("transcript_id").distinct()
    actions = expected.join(complete.withColumn("_ok", F.lit(True)), "transcript_id", "left").select(
        "transcript_id", F.when(F.col("_ok"), "reuse").otherwise("recompute").alias("action"))
    work_root(corpus.spark)
    actions = actions.checkpoint()
    redo = corpus.limited_to(actions.where(F.col("action") == "recompute").select("transcript_id"))
    lines = snapshots_out.snapshot_lines(redo.enriched, redo.transcript_speakers, redo.settled("touched"),
                                         redo.settled("definitions"))
    _run_write(snapshots_out.write_snapshots(lines, store), store, "snapshots")
    return actions
