"""Corpus tables read with fixed schemas."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mundart.schemas import TABLES

# A span of time as text: sign, days, hours, minutes, seconds; also as Spark prints an interval.
CLOCK = (r"^(?:INTERVAL ')?([-+]?)(?:(\d+)(?: days?)? )?(\d+):(\d+):(\d+(?:\.\d+)?)(?:' DAY TO SECOND)?$")


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """One corpus table from ``<corpus_dir>/<name>.parquet`` with its fixed schema.

    Giving the schema keeps column pruning and filter push-down into the scan,
    and makes a file with drifting types fail instead of changing results. A
    file that lacks a column is refused, as Spark would read it as nulls.
    """
    path = os.path.join(corpus_dir, f"{name}.parquet")
    checked = spark.sparkContext.__dict__.setdefault("_mundart_checked", set())
    if path not in checked:  # reading the columns takes a job of its own
        missing = set(TABLES[name].names) - set(spark.read.parquet(path).columns)
        if missing:
            raise ValueError(f"{path} lacks the columns {sorted(missing)}")
        checked.add(path)
    return spark.read.schema(TABLES[name]).parquet(path)


# Times as timelines print them: 0:00:01.500000, or -1 day, 23:59:59.990000 for a time before 0.
CLOCK_TEXT = r"^(?:(-?\d{1,8}) days?, )?(\d{1,4}):([0-5]\d):([0-5]\d)(?:\.(\d{1,6}))?\z"


def stored_time(column: Column, kind: str) -> Column:
    """Microseconds of a time stored as a day-time interval or as text (``CLOCK_TEXT``); null if unreadable.

    ``kind`` is the column's type as Spark names it.
    """
    if kind.startswith("interval"):
        span = column.cast("interval day to second")
        days, hours, minutes = (F.extract(F.lit(part), span).cast("long") for part in ("DAY", "HOUR", "MINUTE"))
        return ((days * 24 + hours) * 60 + minutes) * 60_000_000 + (
            F.extract(F.lit("SECOND"), span) * 1_000_000).cast("long")
    text = column.cast("string")
    days, hours, minutes, seconds = (F.coalesce(F.regexp_extract(text, CLOCK_TEXT, i).try_cast("long"), F.lit(0))
                                     for i in (1, 2, 3, 4))
    micros = F.rpad(F.regexp_extract(text, CLOCK_TEXT, 5), 6, "0").try_cast("long")
    total = (((days * 24 + hours) * 60 + minutes) * 60 + seconds) * 1_000_000 + micros
    return F.when(F.regexp_like(text, F.lit(CLOCK_TEXT)), total)


def as_microseconds(column: Column, kind: str = "string") -> Column:
    """Times as databases hold them, in microseconds: all that ``stored_time`` reads, and further text.

    Further text is a number of microseconds, or a clock time with a sign or a
    leading count of days (``1 day 02:00:00``).
    """
    if kind.startswith("interval"):
        return stored_time(column, kind)
    text = F.trim(column.cast("string"))
    days, hours, minutes, seconds = (F.coalesce(F.regexp_extract(text, CLOCK, i).try_cast("decimal(20,6)"), F.lit(0))
                                     for i in (2, 3, 4, 5))
    sign = F.when(F.regexp_extract(text, CLOCK, 1) == "-", -1).otherwise(1)
    total = (((days * 24 + hours) * 60 + minutes) * 60 + seconds) * 1_000_000 * sign
    return F.coalesce(stored_time(text, "string"), F.when(F.regexp_like(text, F.lit(CLOCK)), total.cast("long")),
                      text.try_cast("long"))


def import_speech_events(source: DataFrame) -> DataFrame:
    """Speech events from the columns ``id, start_time, end_time`` of the database that holds them.

    Every event is kept: ``event_id, start_us, end_us`` and ``is_bad``, which
    marks events with a time that cannot be read. A source that lacks one of
    the columns is refused.
    """
    kinds = dict(source.dtypes)
    missing = {"id", "start_time", "end_time"} - set(kinds)
    if missing:
        raise ValueError(f"the source of speech events lacks the columns {sorted(missing)}")
    start, end = (stored_time(F.col(c), kinds[c]) for c in ("start_time", "end_time"))
    unread = [F.col(c).isNotNull() & us.isNull() for c, us in (("start_time", start), ("end_time", end))]
    return source.select(F.col("id").cast("long").alias("event_id"), start.alias("start_us"), end.alias("end_us"),
                         (unread[0] | unread[1]).alias("is_bad"))


def read_corpus_tables(spark: SparkSession, corpus_dir: str) -> dict[str, DataFrame]:
    """All corpus tables of a folder, keyed by table name."""
    return {name: read_table(spark, corpus_dir, name) for name in TABLES}


def key_ranges(key: str, starts: Sequence[int]) -> list[str]:
    """SQL conditions that cut a table at the ids ``starts``; every row meets exactly one, a null id the first."""
    cuts = sorted(set(starts))[1:]
    if not cuts:
        return ["1 = 1"]
    between = [f"{key} >= {low} AND {key} < {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"{key} < {cuts[0]} OR {key} IS NULL", *between, f"{key} >= {cuts[-1]}"]


def read_table_jdbc(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                    partitions: int | None = None) -> DataFrame:
    """One corpus table from a database, read in parallel ranges of its first (id) column.

    The database first cuts the ids into ``partitions`` ranges with equal
    numbers of rows, so that gaps in the ids leave no task idle; filters on the
    result are pushed into each range's query. Columns are cast to the fixed
    schema; times may be stored as intervals or as text.
    """
    schema = TABLES[name]
    key = schema.fieldNames()[0]
    n = int(partitions or spark.sparkContext.defaultParallelism)
    starts = spark.read.jdbc(url, f"(SELECT MIN({key}) AS start_id FROM (SELECT {key}, NTILE({n}) OVER (ORDER BY {key}) "
                                  f"AS part FROM {name} WHERE {key} IS NOT NULL) cut GROUP BY part) starts",
                             properties=properties)
    raw = spark.read.jdbc(url, name, predicates=key_ranges(key, [int(r[0]) for r in starts.collect()]), properties=properties)
    kinds = dict(raw.dtypes)
    return raw.select(*[(as_microseconds(F.col(f.name), kinds[f.name]) if f.name.endswith("_us")
                         else F.col(f.name).cast(f.dataType)).alias(f.name) for f in schema.fields])


def read_corpus_tables_jdbc(spark: SparkSession, url: str, properties: dict[str, str],
                            partitions: int | None = None) -> dict[str, DataFrame]:
    """All corpus tables from a database (tables named as the corpus tables), keyed by table name."""
    return {name: read_table_jdbc(spark, url, name, properties, partitions) for name in TABLES}
