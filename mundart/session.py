"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimensions up to this many rows are broadcast to every task; larger ones go
# through a shuffle join. Every dimension the jobs broadcast is checked.
BROADCAST_ROW_LIMIT = 2_000_000


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach. A
    local session without the setting gets a private folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="mundart-work-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the work root, for one run's output."""
    root = work_root(spark)
    path = os.path.join(root.removeprefix("file:"), f"{label}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, bound: DataFrame | None = None) -> DataFrame:
    """Broadcast ``df`` when it has at most ``limit`` rows, else leave the join to the planner.

    The count proves the size bound before the hint is given; above the bound
    the join stays a shuffle join. ``bound`` is a table with at least as many
    rows as ``df`` (for example the dimension table that ``df`` filters), and
    it is counted instead, so proving the bound never recomputes the fact
    tables that ``df`` was derived from.
    """
    probe = df if bound is None else bound
    if is_small(probe, limit):
        return F.broadcast(df)
    return df


def shuffled(df: DataFrame) -> DataFrame:
    """Mark ``df`` as a table that grows with the corpus, so the joins it enters never send it to every task.

    The planner guesses a table's size from its compressed files. Ids compress
    so well that millions of rows can look small enough to be gathered on the
    driver and broadcast. A ``sized_broadcast`` on the other side still counts.
    """
    return df.hint("merge")


def is_small(probe: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``probe`` has at most ``limit`` rows; proven once per plan and limit for each corpus.

    A dimension is joined by several steps of one job; the proof is kept by the
    plan's semantic hash, so its count runs once. ``forget_sizes`` ends it.
    """
    sc = probe.sparkSession.sparkContext
    proven = sc.__dict__.setdefault("_mundart_sizes", {})
    key = (probe.semanticHash(), limit)
    if key not in proven:
        proven[key] = probe.limit(limit + 1).count() <= limit
    return proven[key]


def forget_sizes(spark: SparkSession) -> None:
    """Drop all size proofs: tables may have grown since they were counted."""
    spark.sparkContext.__dict__.pop("_mundart_sizes", None)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Jobs that run Python on executors (XML parsing, document writing) need
    the package there; it is zipped into a temporary folder, from which
    ``addPyFile`` serves it to every executor while the application runs.
    """
    sc = spark.sparkContext
    if getattr(sc, "_mundart_shipped", False):
        return
    import shutil

    import mundart
    package_dir = os.path.dirname(os.path.abspath(mundart.__file__))
    sc._mundart_code = tempfile.TemporaryDirectory(prefix="mundart-code-")
    target = os.path.join(os.path.realpath(sc._mundart_code.name), "mundart")
    sc.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(package_dir), "mundart"))
    sc._mundart_shipped = True
