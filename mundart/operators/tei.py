"""TEI XML rendered as fragment rows: one row per output line with sort keys.

Every document is a set of rows ``(file_name, _s, _k1, _k2, _k3, text, tally)``;
sorting a document's rows by the keys gives its lines in order. Rows for one
transcript are built by unions of ordinary DataFrames, so no task ever holds
more than the lines it is streaming to its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mundart.functions import xml_attr, xml_text
from mundart.session import sized_broadcast

TEI_NS = "http://www.tei-c.org/ns/1.0"
XINCLUDE_NS = "http://www.w3.org/2001/XInclude"
XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'
PERSON_LIST_ID = "project_informants"
MAX_INT = 2_147_483_647


def attrs(*pairs: tuple[str, Column]) -> Column:
    """`` name="value"`` for every pair whose value is not null, escaped."""
    return F.concat_ws("", *[F.when(v.isNotNull(), F.concat(F.lit(f' {n}="'), xml_attr(v), F.lit('"')))
                             for n, v in pairs])


def _rows(df: DataFrame, section: int, k1: Column, text: Column, tally: str | None, k2: int = 0,
          k3: Column | None = None) -> DataFrame:
    """A line per row of ``df``; ``_at`` counts along the section and tells where a long file may be cut."""
    at = k1 if k3 is None else k3
    return df.select("transcript_id", F.lit(section).alias("_s"), k1.cast("long").alias("_k1"), F.lit(k2).alias("_k2"),
                     (F.lit(0) if k3 is None else k3).cast("long").alias("_k3"), text.alias("text"),
                     F.lit(tally).alias("tally"), at.cast("long").alias("_at"))


def node_element(kind: Column) -> Column:
    """One transcript node as an XML element, from the columns of an anchored, annotated node."""
    times = [("start", F.col("start_ref")), ("end", F.col("end_ref"))]
    w = F.concat(F.lit("<w"), attrs(("xml:id", F.col("xml_id")), ("lemma", F.col("node_lemma")),
                                    ("type", F.col("type")), ("ana", F.col("ana")), *times),
                 F.lit(">"), xml_text(F.coalesce("node_text", F.lit(""))), F.lit("</w>"))
    pc = F.concat(F.lit("<pc"), attrs(("xml:id", F.col("xml_id")), *times), F.lit(">"),
                  xml_text(F.coalesce("node_text", F.lit(""))), F.lit("</pc>"))
    pause = F.concat(F.lit("<pause"), attrs(("duration", F.col("duration")), *times), F.lit("/>"))
    incident = F.concat(F.lit("<incident"), attrs(*times), F.lit("><desc>"),
                        xml_text(F.coalesce("description", F.lit(""))), F.lit("</desc></incident>"))
    unclear = F.concat(F.lit("<unclear"), attrs(*times), F.lit("/>"))
    return (F.when(kind == "w", w).when(kind == "pc", pc).when(kind == "pause", pause)
            .when(kind == "incident", incident).otherwise(unclear))


def transcript_fragments(declarations: DataFrame, timeline: DataFrame, utterances: DataFrame, nodes: DataFrame,
                         speaker_file: str, project: str) -> DataFrame:
    """Fragment rows of the file of every transcript that has an utterance.

    ``declarations``: feature declarations with ``fs_pos``. ``timeline``:
    ``time_id, absolute``. ``utterances``: ``utt_no, speaker_id, start_ref,
    end_ref, first_pos, last_pos``. ``nodes``: anchored nodes with ``utt_no,
    token_pos, kind`` and their attributes.
    """
    header = F.concat(
        F.lit("<teiHeader><fileDesc><titleStmt><title>"), xml_text(transcript_title(F.col("transcript_id"))),
        F.lit(f"</title></titleStmt><publicationStmt><p>{project}</p></publicationStmt><sourceDesc>"
              f'<xi:include href="{speaker_file}" xpointer="{PERSON_LIST_ID}"/></sourceDesc></fileDesc></teiHeader>'))
    frame = {0: [XML_DECLARATION, f'<TEI xmlns="{TEI_NS}" xmlns:xi="{XINCLUDE_NS}">', header,
                 '<standOff type="feature-declarations">'],
             2: ["</standOff>", '<standOff type="timestamps"><timeline unit="s">'],
             4: ["</timeline></standOff>", "<text><body><div>"],
             6: ["</div></body></text>", "</TEI>"]}

    def line(section: int, k1: Column, k2: int, text: Column | str, tally: str | None, at: Column) -> Column:
        return F.struct(F.lit(section).alias("_s"), k1.cast("long").alias("_k1"), F.lit(k2).alias("_k2"),
                        F.lit(0).cast("long").alias("_k3"), (F.lit(text) if isinstance(text, str) else text).alias("text"),
                        F.lit(tally).cast("string").alias("tally"), at.cast("long").alias("_at"))

    fs = _rows(declarations, 1, F.col("fs_pos"), F.concat(
        F.lit("<fs"), attrs(("xml:id", F.col("fs_id"))), F.lit("><f"), attrs(("name", F.col("category"))),
        F.lit("><fs"), attrs(("feats", F.col("feats"))), F.lit("/></f></fs>")), "fs")
    when = _rows(timeline, 3, F.substring_index("time_id", "_", -1).cast("long"), F.concat(
        F.lit("<when"), attrs(("xml:id", F.col("time_id")), ("absolute", F.col("absolute"))), F.lit("/>")), "when")
    # The first utterance also brings the lines that every file has.
    who = F.concat(F.lit("#spk_"), F.col("speaker_id").cast("string"))
    opening = F.concat(F.lit("<u"), attrs(("who", who), ("start", F.col("start_ref")), ("end", F.col("end_ref"))), F.lit(">"))
    own = F.array(line(5, F.col("utt_no"), 0, opening, "u", F.col("first_pos")),
                  line(5, F.col("utt_no"), 2, "</u>", None, F.col("last_pos")))
    fixed = F.array(*[line(section, F.lit(i), 0, text, None, F.lit(0))
                      for section, lines in frame.items() for i, text in enumerate(lines)])
    utts = utterances.select("transcript_id", F.inline(F.when(F.col("utt_no") == 0, F.concat(fixed, own)).otherwise(own)))
    node_rows = _rows(nodes, 5, F.col("utt_no"), node_element(F.col("kind")), "node", k2=1, k3=F.col("token_pos"))
    return fs.unionByName(when).unionByName(utts).unionByName(node_rows)


def transcript_title(transcript_id: Column) -> Column:
    """The title of a transcript's file."""
    return F.concat(F.lit("Transcript: Transcript_"), transcript_id.cast("string"))


def personography_lines(profiles: DataFrame, file_name: str) -> DataFrame:
    """Fragment rows of the corpus-wide speaker file: one ``person`` line per profile."""
    person = F.concat(
        F.lit("<person"), attrs(("xml:id", F.col("speaker_ref"))), F.lit("><persName>"),
        xml_text(F.col("name")), F.lit("</persName><sex"), attrs(("value", F.col("sex"))), F.lit("/>"),
        F.when(F.col("age").isNotNull(), F.concat(F.lit("<age>"), xml_text(F.col("age")), F.lit("</age>")))
        .otherwise(F.lit("")),
        F.when(F.col("note").isNotNull(), F.concat(F.lit("<note><p>"), xml_text(F.col("note")), F.lit("</p></note>")))
        .otherwise(F.lit("")),
        F.lit("</person>"))
    people = profiles.select(F.lit(1).alias("_s"), F.col("speaker_id").alias("_k"), person.alias("text"))
    head = [XML_DECLARATION, f'<TEI xmlns="{TEI_NS}">',
            "<teiHeader><fileDesc><titleStmt><title>Speakers of the corpus</title></titleStmt>"
            "<publicationStmt><p>Speaker profiles</p></publicationStmt>"
            "<sourceDesc><p>Derived from the speaker tables.</p></sourceDesc></fileDesc></teiHeader>",
            f'<standOff><listPerson xml:id="{PERSON_LIST_ID}">']
    tail = ["</listPerson></standOff>", "</TEI>"]
    spark = profiles.sparkSession
    fixed = spark.createDataFrame([(0, i, t) for i, t in enumerate(head)] + [(2, i, t) for i, t in enumerate(tail)],
                                  "_s int, _k long, text string")
    return fixed.unionByName(people).withColumn("file_name", F.lit(file_name))


def taxonomy_lines(occurrences: DataFrame, catalog: DataFrame, file_name: str, corpus_id: str) -> DataFrame:
    """Fragment rows of the nested TEI feature system of the unfolded taxonomy.

    A node opens at its path and closes at its path extended by the largest
    integer, so sorting by that key nests every subtree inside its parent.
    Entries with a non-empty child list get an ``fs`` of type ``tag`` for
    their children, even when every child is missing.
    """
    lists = catalog.select("catalog_pos", (F.size(F.regexp_extract_all(
        F.coalesce("children_ids", F.lit("")), F.lit(r"([0-9]+)"), 1)) > 0).alias("_has"))
    nodes = occurrences.join(sized_broadcast(lists), "catalog_pos")
    opening = F.concat(F.lit("<f"), attrs(("name", F.col("name")), ("xml:id", F.col("xml_id"))),
                       F.lit("><string>"), xml_text(F.col("label")), F.lit("</string>"),
                       F.when(F.col("_has"), F.lit('<fs type="tag">')).otherwise(F.lit("")))
    closing = F.concat(F.when(F.col("_has"), F.lit("</fs>")).otherwise(F.lit("")), F.lit("</f>"))
    end = F.array(F.lit(MAX_INT))
    body = nodes.select(F.col("path").alias("_k"), opening.alias("text")).unionByName(
        nodes.select(F.concat("path", end).alias("_k"), closing.alias("text")))
    head = [XML_DECLARATION, f'<TEI xmlns="{TEI_NS}">',
            "<teiHeader><fileDesc><titleStmt><title>Feature system of the annotation tags</title></titleStmt>"
            "<publicationStmt><p>Generated from the tag catalog.</p></publicationStmt>"
            "<sourceDesc><p>Tag catalog.</p></sourceDesc></fileDesc></teiHeader>",
            f'<standOff><fs xml:id="{corpus_id}-tags-features" type="feature-system">']
    tail = ["</fs></standOff>", "</TEI>"]
    spark = occurrences.sparkSession
    fixed = spark.createDataFrame(
        [([-1, i], t) for i, t in enumerate(head)] + [([MAX_INT, MAX_INT, i], t) for i, t in enumerate(tail)],
        "_k array<int>, text string")
    return fixed.unionByName(body).withColumn("file_name", F.lit(file_name))
