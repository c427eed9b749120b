"""Streamed export of requested transcripts equals the whole-corpus export of the same files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from mundart.corpus import Corpus
from mundart.plans import export as ex
from mundart.session import fresh_dir
from mundart.streaming.requests import export_requested_transcripts


def test_requested_transcripts_equal_full_export(spark, sf0001):
    corpus = Corpus.from_parquet(spark, sf0001)
    full = fresh_dir(spark, "full-tei")
    ex.export_tei_transcripts(corpus, full).count()
    ids = [r.transcript_id for r in corpus.timed.select("transcript_id").distinct()
           .orderBy("transcript_id").limit(2).collect()]
    requests = fresh_dir(spark, "requests")
    # Two request files; one repeats an id and one names a transcript that does not exist.
    with open(os.path.join(requests, "a.csv"), "w") as f:
        f.write(f"{ids[0]}\n{ids[0]}\n")
    with open(os.path.join(requests, "b.csv"), "w") as f:
        f.write(f"{ids[1]}\n-5\n")
    out = fresh_dir(spark, "streamed-tei")
    query = export_requested_transcripts(spark, sf0001, requests, out, available_now=True)
    finished = query.awaitTermination(900)
    assert finished, "the stream did not finish the waiting requests"
    assert query.exception() is None
    written = sorted(n for n in os.listdir(out) if n.endswith(".xml"))
    assert written == sorted(f"transcript_{i}.xml" for i in ids), (written, query.recentProgress)
    for name in written:
        with open(os.path.join(out, name), "rb") as a, open(os.path.join(full, name), "rb") as b:
            assert a.read() == b.read(), name
    assert corpus.timed.where(F.col("transcript_id") == -5).count() == 0
