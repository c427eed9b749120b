"""Prepare a folder of documents for training a language model, from raw texts to packed sequences.

Toxic documents go, one document of each group of near-duplicates stays,
personal data is replaced by surrogates, sources are mixed to their weights,
and the result is packed into sequences. Each stage is written as Parquet into
the shared folder of ``spark.checkpoint.dir`` and read again by the next one,
so a lost executor never repeats an earlier stage.

    documents = run(spark, "/data/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mundart.llm import mixing, packing, simhash, surrogates, toxicity
from mundart.llm.tokenizers import ByteTokenizer, tokenizer_path
from mundart.session import fresh_dir


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.7, learned from the folder's labels."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints over four words differ in four bits at most."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def without_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with surrogates for personal data, drawn anew in each run; their length in characters is counted anew."""
    replaced = surrogates.with_surrogates(docs)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return replaced.withColumn("n_chars", length).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), most_repeats=3)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 1,024 tokens."""
    return packing.pack(docs, ByteTokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), capacity=1024)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("private_data", without_private_data),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        out = fresh_dir(spark, name) + "/documents.parquet"
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
