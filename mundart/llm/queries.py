"""The corpus preparation jobs as queries over a folder of Parquet tables.

Each function takes a SparkSession and the folder and returns a DataFrame
over the whole table it works on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mundart.llm import (mixing, neighbours, packing, shards, simhash, similar_vectors, suffix_tree, surrogates,
                         token_counts, toxicity, url_rules)
from mundart.llm.tokenizers import ByteTokenizer, tokenizer_path

TOKENIZER = "byte_bpe_50k.json"
URL_RULES = """
SELECT * FROM VALUES
    ('net/', 'block'),
    ('example.net/en/', 'allow'),
    ('example.com/de/', 'block'),
    ('org/fr/', 'allow')
AS rules(rule, verdict)
"""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 1,024 tokens."""
    tokenizer = ByteTokenizer.from_file(tokenizer_path(TOKENIZER))
    return packing.pack(_table(spark, folder, "documents"), tokenizer, capacity=1024)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 40, its slot there, and its shard among 41."""
    return shards.shard_documents(_table(spark, folder, "documents"), shards=40)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix whose sources weigh 5, 2 and 1 in turn."""
    return mixing.mix(_table(spark, folder, "documents"), weights=(5, 2, 1), most_repeats=3)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint over shingles of four words and its group at four bits or fewer."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, max_bits=4)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links at a cosine of 0.95 or more, and its group."""
    return similar_vectors.similar_groups(_table(spark, folder, "embeddings"), cosine=0.95)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels that are not held out."""
    return toxicity.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), every=50, neighbours=5)


def private_data_replaced(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Every document with surrogates for its personal data, and how many were put in.

    Surrogates differ from run to run unless the caller keeps a secret ``key``.
    """
    return surrogates.with_surrogates(_table(spark, folder, "documents").select("doc_id", "text"), key, "entities")


def token_counts_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it has more than 512 tokens."""
    tokenizer = ByteTokenizer.from_file(tokenizer_path(TOKENIZER))
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer, limit=512)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability by the suffix tree and by single tokens."""
    return suffix_tree.score_texts(_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL, allowed or blocked by the longest of the URL_RULES that fits."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), spark.sql(URL_RULES))
