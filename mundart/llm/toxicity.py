"""Score texts for toxicity with a weighted grammar of clauses.

Words are mapped to roles (insult, threat, target, negation, report) by a
lexicon. Insults are learned from labelled documents as words and as word
beginnings, threats as words in a clause with a target, each with a weight; a
word that is common in clean documents has none. Small transducers then read a clause:
one for insults and threats, raised by a target nearby; one for negation,
which cancels the offence that follows it; one for reported speech, which
weakens the rest of the clause. Their composition gives a clause its weight,
and a text's score grows with the clauses that match, never with words alone.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mundart.session import ship_package

# Words that steer the grammar; offences themselves are learned.
TARGETS = frozenset("you your yours he she they them him her du dich dir ihr sie er tu toi te vous il elle ils "
                    "tú ti usted ustedes él ella ellos".split())
NEGATIONS = frozenset("not never no isn't aren't wasn't nicht kein keine niemals ne pas jamais nunca jamás".split())
REPORTS = frozenset("said says wrote writes claimed called quoted sagte schrieb nannte behauptete dit écrit appelé "
                    "dijo escribió llamó".split())
THREATS = frozenset("kill hurt destroy beat shoot stab burn töte töten schlage tuer frapper matar golpear".split())

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE = re.compile(r"[.!?;:\n,]+")

# Shortest and longest word beginning that can be learned as an offence.
STEM_LENGTHS = range(4, 9)
# A clause's weight is a log-odds. What the transducers add or take from it:
TARGET_WEIGHT = 0.5
REPORT_FACTOR = 0.5
NEGATION_REACH = 3


@dataclass
class Lexicon:
    """Weights of offences and the log-odds of a text without any.

    Offences are whole words (marked by a final ``$``), threats with a target
    (by a final ``!``) and word beginnings.
    """

    weights: dict[str, float] = field(default_factory=dict)
    prior: float = -4.0

    def weight(self, word: str) -> float:
        """The largest weight of the word or of one of its beginnings; 0 for any other word."""
        best = self.weights.get(word + "$", 0.0)
        for n in STEM_LENGTHS:
            if n > len(word):
                break
            best = max(best, self.weights.get(word[:n], 0.0))
        return best


def clause_weight(words: list[str], weights: Mapping[str, float]) -> float:
    """The log-odds that a clause adds: the composed transducers read it once, left to right.

    ``weights`` has the offence weight of each word that has one. A threat's
    weight, under the word and ``!``, counts only with a target in its clause.
    """
    negated = 0          # words the last negation still reaches
    reported = False     # a verb of speech came before
    targeted = any(w in TARGETS for w in words)
    total = 0.0
    for word in words:
        if word in NEGATIONS:
            negated = NEGATION_REACH
            continue
        if word in REPORTS:
            reported = True
        offence = weights.get(word, 0.0)
        if word in THREATS and targeted:
            offence = max(offence, weights.get(word + "!", 0.0))
        if offence and not negated:
            offence += TARGET_WEIGHT if targeted else 0.0
            total += offence * (REPORT_FACTOR if reported else 1.0)
        negated = max(0, negated - 1)
    return total


class Grammar:
    """Scores texts with one lexicon. Weights are kept for each word seen, within a bound."""

    KEPT_WORDS = 500_000

    def __init__(self, lexicon: Lexicon) -> None:
        self.lexicon = lexicon
        self.known: dict[str, float] = {}

    def offences(self, words: set[str]) -> dict[str, float]:
        """The weights of those words that are offences."""
        if len(self.known) > self.KEPT_WORDS:
            self.known.clear()
        found = {}
        for word in words:
            weight = self.known.get(word)
            if weight is None:
                weight = self.known[word] = self.lexicon.weight(word)
            if weight:
                found[word] = weight
        for threat in words & THREATS:
            if weight := self.lexicon.weights.get(threat + "!"):
                found[threat + "!"] = weight
        return found

    def score(self, text: str) -> tuple[float, int]:
        """The probability that a text is toxic and the number of clauses that matched."""
        text = text.lower()
        offences = self.offences(set(WORD.findall(text)))
        total, matched = self.lexicon.prior, 0
        if offences:
            for clause in CLAUSE.split(text):
                weight = clause_weight(WORD.findall(clause), offences)
                matched += weight > 0
                total += weight
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total)))), matched


def word_features(text: str) -> set[str]:
    """What a text holds of possible offences: words, their beginnings, and threats that a clause turns on a target."""
    text = text.lower()
    words = set(WORD.findall(text))
    found = {w + "$" for w in words} | {w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)}
    if threats := words & THREATS:
        for clause in map(WORD.findall, CLAUSE.split(text)):
            found |= {t + "!" for t in threats.intersection(clause) if clause_weight(clause, {t + "!": 1.0})}
    return found


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label that hold a feature, summed per task."""
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            counts[toxic].update(word_features(text.as_py() or ""))
            counts[toxic][""] += 1
    for toxic, found in counts.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array([toxic] * len(found), pa.int32()),
             pa.array(list(found.values()), pa.int64())], ["feature", "toxic", "n"])


def learn_lexicon(docs: DataFrame, labels: DataFrame, *, rows: int = 20_000, support: float = 0.02,
                  precision: float = 0.99) -> Lexicon:
    """Offences and their weights from labelled documents.

    ``labels`` (``doc_id``, ``toxic``) is cut to at most ``rows`` rows, drawn
    by hash. A word, beginning or threat is an offence if it occurs in a share
    ``support`` of the toxic documents at least and if ``precision`` of the
    documents with it are toxic, both labels weighed alike. So the lexicon has
    at most (features per document / support) entries. Without toxic and clean
    examples it is empty. The log-odds of a text without offences falls with
    the number of clean examples, as the weight of a sure offence rises with it.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    counts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(chosen), "doc_id").select("text", "toxic").mapInArrow(
        _counted, "feature string, toxic int, n long")
    toxic, clean = (F.sum(F.when(F.col("toxic") == t, F.col("n")).otherwise(0)) for t in (1, 0))
    by_feature = counts.groupBy("feature").agg(toxic.alias("toxic"), clean.alias("clean")).checkpoint()
    totals = by_feature.where("feature = ''").first()
    if not totals or not totals["toxic"] or not totals["clean"]:
        return Lexicon()
    share = F.col("toxic") / totals["toxic"]
    purity = share / (share + F.col("clean") / totals["clean"])
    offences = by_feature.where((F.col("feature") != "") & (share >= support) & (F.col("toxic") >= 3)
                                & (purity >= precision)).collect()
    weights = {r["feature"]: math.log((r["toxic"] + 0.5) / (totals["toxic"] + 1))
               - math.log((r["clean"] + 0.5) / (totals["clean"] + 1)) for r in offences}
    return Lexicon(weights, prior=-0.6 * math.log(totals["clean"] + 1))


def held_out(doc_id: Column) -> Column:
    """Rows kept from learning: a third of all, by the checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def _scored(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    grammar = Grammar(lexicon)
    for batch in batches:
        document, texts = batch.columns
        scores = [grammar.score(t.as_py() or "") for t in texts]
        yield pa.RecordBatch.from_arrays(
            [document, pa.array([s for s, _ in scores], pa.float64()), pa.array([m for _, m in scores], pa.int64())],
            ["document", "score", "clauses"])


def with_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``document`` (a row of ``docs``), its ``score`` (0 to 1) and ``clauses``, the number of clauses that matched.

    Only ``text`` is read. Null and empty texts get the score of a text
    without offences. All rows are kept, and their columns may have any names.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.col("text").cast("string").alias("text"))
    schema = rows.select("document").schema.add("score", "double").add("clauses", "long")
    return rows.mapInArrow(lambda b: _scored(b, lexicon), schema)


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted`` and ``clauses`` of every document.

    Learns from labels whose documents are not held out.
    """
    lexicon = learn_lexicon(docs, labels.where(~held_out(F.col("doc_id"))))
    return with_toxicity(docs.select("doc_id", "text"), lexicon).select(
        "document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "clauses")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the documents whose score reaches ``threshold``; learns as ``score_documents`` does."""
    lexicon = learn_lexicon(docs, labels.where(~held_out(F.col("doc_id"))))
    return with_toxicity(docs, lexicon).where(F.col("score") < threshold).select("document.*")
