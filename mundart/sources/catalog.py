"""The tag catalog from its JSON file: a list whose first element holds ``tags``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mundart.schemas import CATALOG_FILE


def read_tag_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Catalog entries in list order, ``catalog_pos`` counting from 0; absent keys read as null.

    The file's top level must be a JSON list: anything else, and a damaged
    file, raises an error when the job runs, and gives no rows. The catalog is one small file, so it
    is read whole as one value.
    """
    text = spark.read.text(path, wholetext=True)
    is_list = F.regexp_like("value", F.lit(r"^\s*\["))
    checked = text.select(F.when(is_list, F.col("value")).otherwise(F.raise_error(F.concat(
        F.lit("tag catalog is not a JSON list: "), F.col("_metadata.file_name")))).alias("value"))
    parsed = checked.select(F.get(F.from_json("value", CATALOG_FILE, {"mode": "FAILFAST"}), 0).alias("first"))
    entries = parsed.select(F.posexplode("first.tags").alias("catalog_pos", "e"))
    return entries.select(F.col("catalog_pos").cast("int"), "e.tag_id", "e.tag_abbrev", "e.tag_name", "e.tag_gene",
                          "e.tag_ebene_id", "e.children_ids")
