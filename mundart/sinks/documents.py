"""Write one text file per document, streamed from sorted fragment rows.

Fragment rows carry a document key, the document's file name, sort keys and
one line of text. Spark shuffles them by document and sorts each document's
lines; a task then streams its documents to their files, one at a time, so no
document is ever assembled in memory. A very long document can be cut into
pieces, which many tasks write side by side and one task then joins byte by
byte. Each file is written under a temporary name and moved into place when
complete, so a retried or speculative task never leaves a partial file behind.
"""

from __future__ import annotations

import hashlib
import itertools
import shutil
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mundart.session import fresh_dir, ship_package

STATS_SCHEMA = "file_name string, n_lines long, tallies map<string,bigint>"
PIECE_SCHEMA = f"{STATS_SCHEMA}, piece long"
COPY_BYTES = 8 << 20


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The Arrow filesystem and in-filesystem path of a local path or URI."""
    if "://" not in path:
        path = path.removeprefix("file:")
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


def _stats_batch(stats: list[tuple[str, int, dict[str, int], int | None]]) -> pa.RecordBatch:
    names, lines, tallies, pieces = zip(*stats, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), pa.array(lines, pa.int64()),
         pa.array([list(t.items()) for t in tallies], pa.map_(pa.string(), pa.int64())), pa.array(pieces, pa.int64())],
        names=["file_name", "n_lines", "tallies", "piece"])


def piece_path(parts: str, name: str, piece: int) -> str:
    """Where a piece of a document waits to be joined."""
    return f"{parts}/{name}.{piece}"


def _stream_documents(batches: Iterator[pa.RecordBatch], out_dir: str, parts: str | None) -> Iterator[pa.RecordBatch]:
    """Write each document, or each piece of one, and count its lines."""
    fs, root = filesystem(out_dir)

    def runs() -> Iterator[tuple[tuple[str, int | None], list[str], list[str | None]]]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("file_name", "piece", "text", "tally")]
            start = 0
            for key, same in itertools.groupby(zip(columns[0], columns[1], strict=True)):
                end = start + sum(1 for _ in same)
                yield key, columns[2][start:end], columns[3][start:end]
                start = end

    for (name, piece), chunks in itertools.groupby(runs(), key=lambda run: run[0]):
        target = f"{root}/{name}" if piece is None else piece_path(filesystem(parts)[1], name, piece)
        folder, _, base = target.rpartition("/")
        waiting = f"{folder}/.{base}.{uuid.uuid4().hex}.tmp"
        lines, tallies = 0, {}
        with fs.open_output_stream(waiting) as out:
            for _, texts, marks in chunks:
                out.write("".join(t + "\n" for t in texts).encode("utf-8"))
                lines += len(texts)
                for mark in marks:
                    if mark is not None:
                        tallies[mark] = tallies.get(mark, 0) + 1
        fs.move(waiting, target)
        yield _stats_batch([(name, lines, tallies, piece)])


def _join_documents(batches: Iterator[pa.RecordBatch], out_dir: str, parts: str) -> Iterator[pa.RecordBatch]:
    """Join the pieces of each document, given by name and piece; the pieces stay, so a repeated task finds them."""
    fs, root = filesystem(out_dir)
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in (
        "file_name", "n_lines", "tallies", "piece")), strict=True))
    for name, pieces in itertools.groupby(rows, key=lambda row: row[0]):
        lines, tallies = 0, {}
        waiting = f"{root}/.{name}.{uuid.uuid4().hex}.tmp"
        with fs.open_output_stream(waiting) as out:
            for _, n, counts, piece in pieces:
                with fs.open_input_stream(piece_path(filesystem(parts)[1], name, piece)) as part:
                    shutil.copyfileobj(part, out, COPY_BYTES)
                lines += n
                for mark, count in counts:
                    tallies[mark] = tallies.get(mark, 0) + count
        fs.move(waiting, f"{root}/{name}")
        yield _stats_batch([(name, lines, tallies, None)])


def write_documents(fragments: DataFrame, out_dir: str, file_name: Column | str, order: Sequence[Column | str],
                    text: Column | str = "text", tally: Column | None = None, piece: Column | None = None) -> DataFrame:
    """Write each document's lines, in ``order``, to ``out_dir/<file_name>``.

    Returns the written files' statistics: ``file_name``, ``n_lines`` and
    ``tallies``, the number of lines per ``tally`` value. The returned
    DataFrame is lazy; writing happens when it is computed, so callers save
    it (for example as a Parquet table) to run the write exactly once.

    ``piece`` cuts long documents: a whole number that never falls in the
    order of a document's lines, or null on all of them to leave the document
    whole. Pieces wait in the session's work folder until they are joined.
    """
    ship_package(fragments.sparkSession)
    staged = fragments.select(
        F.col(file_name).alias("file_name") if isinstance(file_name, str) else file_name.alias("file_name"),
        (F.lit(None) if piece is None else piece).cast("long").alias("piece"),
        *[F.col(o) if isinstance(o, str) else o for o in order],
        (F.col(text) if isinstance(text, str) else text).alias("text"),
        (tally if tally is not None else F.lit(None).cast("string")).alias("tally"),
    )
    keys = [c for c in staged.columns if c not in ("text", "tally")]
    parts = None if piece is None else fresh_dir(fragments.sparkSession, "pieces")
    dealt = ["file_name"] if piece is None else ["file_name", "piece"]
    written = staged.repartition(*dealt).sortWithinPartitions(*keys).select("file_name", "piece", "text", "tally").mapInArrow(
        partial(_stream_documents, out_dir=out_dir, parts=parts), PIECE_SCHEMA)
    if piece is None:
        return written.drop("piece")
    # Both readers of the counts see one write.
    written = written.checkpoint()
    joined = written.where("piece IS NOT NULL").repartition("file_name").sortWithinPartitions("file_name", "piece").mapInArrow(
        partial(_join_documents, out_dir=out_dir, parts=parts), PIECE_SCHEMA)
    return written.where("piece IS NULL").unionByName(joined).drop("piece")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(batch.column("file_name").to_pylist(), batch.column("text").to_pylist()))
    for name, lines in itertools.groupby(rows, key=lambda row: row[0]):
        digest = hashlib.sha256()
        for _, text in lines:
            digest.update(text.encode("utf-8") + b"\n")
        yield pa.RecordBatch.from_pydict({"file_name": [name], "digest": [digest.hexdigest()]})


def document_digests(fragments: DataFrame, file_name: Column, order: Sequence[str]) -> DataFrame:
    """``file_name`` and ``digest``: the SHA-256 of each file that ``write_documents`` would write, writing none."""
    ship_package(fragments.sparkSession)
    rows = fragments.select(file_name.alias("file_name"), *order, "text")
    return rows.repartition("file_name").sortWithinPartitions("file_name", *order).select("file_name", "text").mapInArrow(
        _digests, "file_name string, digest string")
