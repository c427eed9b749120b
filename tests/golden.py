"""A small hand-checked corpus: transcript 7 with nine timed tokens and one untimed.

All names, codes and texts are made up for the test. Times are microseconds.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from mundart.corpus import Corpus
from mundart.schemas import TABLES

S = 1_000_000

TOKENS = [
    # token_id, transcript_id, speaker_id, event_id, token_seq, ortho, text_in_ortho, pos, lemma
    (101, 7, 1, 1, 1, "ich", None, "PRON", "ich"),
    (102, 7, 1, 1, 2, "tät", "täte", "AUX", "tun"),
    (103, 7, 1, 2, 3, "gehen", "", "VERB", "gehen"),
    (104, 7, 1, 3, 4, ".", None, "PUNCT", "."),
    (105, 7, 2, 4, 5, "((1,2s))", None, None, None),
    (106, 7, 2, 4, 6, "((lacht))", None, None, None),
    (107, 7, 2, 4, 7, "((hustet))", None, None, None),
    (108, 7, 2, 4, 8, "(?)", None, None, None),
    (109, 7, 1, 4, 9, " A&O ", None, None, " "),
    (110, 7, 1, 99, 10, "weg", None, "ADV", "weg"),
]
EVENTS = [(1, 0, 3 * S // 2), (2, 3 * S // 2, 4 * S), (3, 2 * S, 3 * S), (4, 4 * S, None)]
TAGS = [(1, "MOD", 0), (2, "peri", 1), (3, "Laut", 1), (4, "nah", 2), (9, "Fremd", 0)]
CATALOG = [
    (0, 1, "MOD", "Modus", 0, 1, "{2,3,77}"),
    (1, 2, "periX", "Variante", 1, 2, None),
    (2, 2, "PERI", "Periphrase", 1, 1, "{4}"),
    (3, 3, "Laut", "Lautung", 1, 2, "{4}"),
    (4, 4, "nah", None, 2, 1, "{}"),
]


def golden_tables(spark: SparkSession) -> dict:
    tokens = [(t[0], t[1], t[2], t[3], t[4], t[5], None, t[6], t[7], None, t[8], None, None) for t in TOKENS]
    annotations, links = [], []
    next_id = 1000

    def annotate(token_id, tokenset_id, tag_ids):
        nonlocal next_id
        next_id += 1
        annotations.append((next_id, token_id, tokenset_id))
        links.extend((next_id, tag, 1, seq) for seq, tag in enumerate(tag_ids, start=1))
    annotate(102, None, [1, 2, 9])
    annotate(104, None, [1])
    annotate(None, 10, [4, 3])
    annotate(None, 11, [9])
    annotate(None, 12, [1])
    rows = {
        "tokens": tokens,
        "speech_events": EVENTS,
        "annotations": annotations,
        "annotation_tags": links,
        "tags": TAGS,
        "tag_layers": [(1, "Lautung")],
        "tokensets": [(10, None, None), (11, None, None), (12, None, None)],
        "set_members": [(10, 102), (10, 103), (11, 103), (12, 103)],
        "speakers": [(1, "0007", 1, 1, None), (2, "X1", 2, None, None)],
        "persons": [(1, True), (2, None)],
        "speaker_groups": [(1, "alt (60+)")],
        "tag_catalog": CATALOG,
    }
    return {name: spark.createDataFrame(rows[name], TABLES[name]) for name in TABLES}


def golden_corpus(spark: SparkSession) -> Corpus:
    return Corpus(spark, golden_tables(spark))


EXPECTED_VERTICAL = """<doc id="corpus">
<file id="transcript_7.xml" title="Transcript: Transcript_7">
<u who="spk_1" sex="female" age="alt (60+)" name="Informant 0007" start="0:00:00" end="0:00:03">
ich\tich\tPRON\t-\t-\t0:00:00\t0:00:01.500000
täte\ttun\tAUX\t#Laut #nah\t#MOD #peri\t0:00:00\t0:00:01.500000
gehen\tgehen\tVERB\t#Laut #nah|#MOD\t-\t0:00:01.500000\t0:00:04
.\t-\t-\t-\t-\t0:00:02\t0:00:03
</u>
<u who="spk_2" sex="not provided" age="UNK" name="Informant X1" start="0:00:04" end="">
<pause duration="1,2s"/>
<pause duration="hustet"/>
</u>
<u who="spk_1" sex="female" age="alt (60+)" name="Informant 0007" start="0:00:04" end="">
A&O\t-\t-\t-\t-\t0:00:04\t-
</u>
</file>
</doc>
"""

EXPECTED_TEI = """<TEI xmlns="http://www.tei-c.org/ns/1.0" xmlns:xi="http://www.w3.org/2001/XInclude">
  <teiHeader><fileDesc>
    <titleStmt><title>Transcript: Transcript_7</title></titleStmt>
    <publicationStmt><p>Annotated speech corpus</p></publicationStmt>
    <sourceDesc><xi:include href="people.xml" xpointer="project_informants"/></sourceDesc>
  </fileDesc></teiHeader>
  <standOff type="feature-declarations">
    <fs xml:id="fs_tokenset_10"><f name="ann_tokenset_tags"><fs feats="#Laut #nah"/></f></fs>
    <fs xml:id="fs_tokenset_12"><f name="ann_tokenset_tags"><fs feats="#MOD"/></f></fs>
    <fs xml:id="fs_102_ann"><f name="ann_tags"><fs feats="#MOD #peri"/></f></fs>
  </standOff>
  <standOff type="timestamps"><timeline unit="s">
    <when xml:id="TL_0" absolute="0:00:00"/>
    <when xml:id="TL_1" absolute="0:00:01.500000"/>
    <when xml:id="TL_2" absolute="0:00:02"/>
    <when xml:id="TL_3" absolute="0:00:03"/>
    <when xml:id="TL_4" absolute="0:00:04"/>
  </timeline></standOff>
  <text><body><div>
    <u who="#spk_1" start="#TL_0" end="#TL_3">
      <w xml:id="t101" lemma="ich" type="PRON" start="#TL_0" end="#TL_1">ich</w>
      <w xml:id="t102" lemma="tun" type="AUX" ana="#fs_102_ann #fs_tokenset_10" start="#TL_0" end="#TL_1">täte</w>
      <w xml:id="t103" lemma="gehen" type="VERB" ana="#fs_tokenset_10 #fs_tokenset_11 #fs_tokenset_12" start="#TL_1" end="#TL_4">gehen</w>
      <pc xml:id="t104" start="#TL_2" end="#TL_3">.</pc>
    </u>
    <u who="#spk_2" start="#TL_4">
      <pause duration="1,2s" start="#TL_4"/>
      <incident start="#TL_4"><desc>lacht</desc></incident>
      <pause duration="hustet" start="#TL_4"/>
      <unclear start="#TL_4"/>
    </u>
    <u who="#spk_1" start="#TL_4">
      <w xml:id="t109" lemma=" " start="#TL_4">A&amp;O</w>
    </u>
  </div></body></text>
</TEI>
"""

EXPECTED_TAXONOMY = [
    # path, xml_id, name, label
    ([0], "tag-1_1", "MOD", "Modus"),
    ([0, 0], "tag-2_1", "PERI", "Periphrase"),
    ([0, 0, 0], "tag-4_1", "nah", "Unnamed Tag"),
    ([0, 1], "tag-3_1", "Laut", "Lautung"),
    ([0, 1, 0], "tag-4_2", "nah", "Unnamed Tag"),
]
