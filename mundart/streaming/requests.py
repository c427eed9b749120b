"""Export transcripts to TEI as requests for them arrive.

Requests are CSV files, one transcript id per line, dropped into a folder.
Each micro-batch exports the requested transcripts with the same job as a
whole-corpus export, restricted to those ids, so a streamed file equals the
file a full export writes. A transcript requested again is written again;
each file is replaced as a whole, never left half-written.

The stream's progress lives in a checkpoint folder (by default a new folder
below ``spark.checkpoint.dir``), so a restarted query resumes after the last
exported batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mundart.corpus import Corpus
from mundart.plans import export as ex
from mundart.session import fresh_dir
from mundart.sources.tables import read_corpus_tables

REQUEST_SCHEMA = "transcript_id long"


def transcript_requests(spark: SparkSession, requests_dir: str) -> DataFrame:
    """A streaming DataFrame of requested transcript ids from CSV files in ``requests_dir``."""
    return spark.readStream.schema(REQUEST_SCHEMA).option("header", "false").csv(requests_dir)


def export_batch(corpus_dir: str, out_dir: str):
    """The ``foreachBatch`` function: export the batch's distinct transcripts."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ids = batch.where(F.col("transcript_id").isNotNull()).select("transcript_id").distinct().persist()
        try:
            if ids.isEmpty():
                return
            corpus = Corpus(spark, read_corpus_tables(spark, corpus_dir), transcripts=ids)
            ex.export_tei_transcripts(corpus, out_dir)
        finally:
            ids.unpersist()
    return run


def export_requested_transcripts(spark: SparkSession, corpus_dir: str, requests_dir: str, out_dir: str,
                                 checkpoint_dir: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Start the stream; ``available_now`` exports what is waiting and then stops."""
    writer = (transcript_requests(spark, requests_dir).writeStream
              .foreachBatch(export_batch(corpus_dir, out_dir))
              .option("checkpointLocation", checkpoint_dir or fresh_dir(spark, "requests-progress")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
