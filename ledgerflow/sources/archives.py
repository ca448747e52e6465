"""Statement files as physical lines, from ZIP archives and from loose-file lines.

Both kinds of delivery are brought to one shape, one row per physical line::

    source string        'archive' or 'loose'
    source_id bigint     archive_id or file_id
    member string        full member path inside the archive, or the file name
    received_at          delivery time
    line_no int          1-based line number within the file
    text string          the line without its '\\n' (a '\\r' stays)
    trailing boolean     the empty piece after a file's final line break

Record assembly, delimiter detection and everything after it is shared Spark
work (``ledgerflow.sources.records``). The only Python on executors is the
unzip below: a ZIP member cannot be split, so one task reads one archive. It unzips
each member once, as a stream, and yields bounded Arrow batches, so its memory does not
follow the members' size.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The unzip functions below run on executors. Pickling this module by value
# ships them with the job, so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_COLUMNS = ("source", "source_id", "member", "received_at", "line_no", "text", "trailing")

LINE_SCHEMA = (
    "source string, source_id bigint, member string, received_at timestamp_ntz, "
    "line_no int, text string, trailing boolean"
)

_BATCH_ROWS = 8192


def _members(batches: Iterator[pa.RecordBatch]):
    """Yield (archive_id, received_at, member path, its text as a stream) per non-directory member."""
    import io
    import zipfile

    for batch in batches:
        ids = batch.column("archive_id").to_pylist()
        received = batch.column("received_at").to_pylist()
        contents = batch.column("content")
        for i in range(batch.num_rows):
            with zipfile.ZipFile(io.BytesIO(contents[i].as_py())) as zf:
                for info in zf.infolist():
                    if not info.is_dir():
                        with zf.open(info) as packed:
                            yield ids[i], received[i], info.filename, io.TextIOWrapper(packed, "utf-8", "replace", newline="\n")


def _pieces(text) -> Iterator[tuple[str, bool]]:
    """The text between line breaks, and whether it is the empty piece after the last break."""
    line = "\n"
    for line in text:
        yield line.removesuffix("\n"), False
    if line.endswith("\n"):
        yield "", True


def _line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cols: dict[str, list] = {c: [] for c in LINE_COLUMNS}

    def flush() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays(
            [
                pa.array(cols["source"], pa.string()),
                pa.array(cols["source_id"], pa.int64()),
                pa.array(cols["member"], pa.string()),
                pa.array(cols["received_at"], pa.timestamp("us")),
                pa.array(cols["line_no"], pa.int32()),
                pa.array(cols["text"], pa.string()),
                pa.array(cols["trailing"], pa.bool_()),
            ],
            names=list(LINE_COLUMNS),
        )
        for v in cols.values():
            v.clear()
        return out

    for archive_id, received_at, member, text in _members(batches):
        for n, (piece, trailing) in enumerate(_pieces(text), 1):
            cols["source"].append("archive")
            cols["source_id"].append(archive_id)
            cols["member"].append(member)
            cols["received_at"].append(received_at)
            cols["line_no"].append(n)
            cols["text"].append(piece)
            cols["trailing"].append(trailing)
            if len(cols["text"]) >= _BATCH_ROWS:
                yield flush()
    if cols["text"]:
        yield flush()


def archive_lines(archives: DataFrame) -> DataFrame:
    """Unzip every archive and emit the physical lines of each non-directory member."""
    return archives.select("archive_id", "received_at", "content").mapInArrow(
        _line_batches, LINE_SCHEMA
    )


def loose_lines(statement_lines: DataFrame) -> DataFrame:
    """Loose statement files in the common line shape."""
    return statement_lines.select(
        F.lit("loose").alias("source"),
        F.col("file_id").alias("source_id"),
        F.col("member_name").alias("member"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        F.col("line_no").cast("int").alias("line_no"),
        F.col("text"),
        F.lit(False).alias("trailing"),
    )
