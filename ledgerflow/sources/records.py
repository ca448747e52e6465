"""CSV records of statement files, rebuilt from physical lines in Spark.

A record ends at a line end outside a quoted field, so a quoted field may span
lines. Only a quote at the start of a field opens it; a stray quote inside a plain
field is text. Where fields start depends on the file's own delimiter, which is only
known once the whole file is counted, and whether a line starts inside a quoted field
depends on all lines before it. So for each line and each possible delimiter both
cases are worked out: where the line ends if it starts outside, and where if inside.
Most lines leave the case as it is, some settle it whatever it was, and some swap it,
and such steps combine in any grouping.

A file may be very long, so lines are cut into blocks of ``block_size``
consecutive lines and shuffled once, by (file, block). Inside a block a window
computes, for both possible cases before the block, each line's own case and the
running number of record starts (``windowed_lines``). A summary of one row per block,
computed from the same shuffled data, gives each block its file's delimiter, its true
case and its record offset, and a join back picks the right case for every line. Lines
that open and close their own record (nearly all) are records as they are; only lines
of multi-line records are grouped. The windowed lines feed both the summary and the
join back, so they are materialised once (``ledgerflow.materialize.reuse``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.materialize import reuse

FILE_KEY = ("source", "source_id", "member")

RECORD_COLUMNS = ("source", "source_id", "member", "received_at", "record_no", "first_line_no", "text")

# The rest of a quoted field up to its closing quote.
_CONTENT = r'[^"]*+(?:""[^"]*+)*+"'
_REST = "^" + _CONTENT


def count_char(text: str, char: str) -> Column:
    """How often ``char`` occurs in the column ``text``."""
    return F.length(text) - F.length(F.replace(F.col(text), F.lit(char), F.lit("")))


def chosen_delimiter(commas: str, semicolons: str) -> Column:
    """``,`` only where commas strictly outnumber semicolons over the whole file, else ``;``."""
    return F.when(F.col(commas) > F.col(semicolons), ",").otherwise(";")


def _without_return(text: Column) -> Column:
    """``text`` less a carriage return at its end."""
    return F.when(F.endswith(text, F.lit("\r")), F.left(text, F.length(text) - 1)).otherwise(text)


def _clean_lines(lines: DataFrame) -> DataFrame:
    text = F.col("text")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    text = F.when(F.col("source") == "loose", _without_return(text)).otherwise(text)
    return lines.select(*FILE_KEY, "received_at", "line_no", text.alias("text"), "trailing")


def _ends_inside(text: Column, separator: str) -> Column:
    """1 if a line that starts outside a quoted field ends inside one, else 0."""
    opening = f'(^|{separator})"'
    return F.regexp_replace(text, opening + _CONTENT, "$1").rlike(opening).cast("int")


def _with_cases(rows: DataFrame, keys: list[str], order: str, numbers: Sequence[int]) -> DataFrame:
    """Adds ``__out_case`` and ``__in_case``: whether each row starts inside a quoted field (1) if the first one starts outside, and if inside.

    ``__out`` and ``__in`` are the case after a row that starts outside, and inside. The
    last row that settles the case counts, and every swap since. All names end in a
    separator's number; one pass over the rows serves all of ``numbers``.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    upto, before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow), w.rowsBetween(Window.unboundedPreceding, -1)
    out, inside = ([F.col(f"{case}{i}") for i in numbers] for case in ("__out", "__in"))
    swap = [((o == 1) & (n == 0)).cast("int") for o, n in zip(out, inside)]
    settles = [F.when(o == n, F.struct(o.alias("case"), f"__swaps{i}")) for i, o, n in zip(numbers, out, inside)]
    rows = rows.select("*", *[F.sum(s).over(upto).alias(f"__swaps{i}") for i, s in zip(numbers, swap)])
    rows = rows.select("*", *[F.last(s, ignorenulls=True).over(before).alias(f"__last{i}") for i, s in zip(numbers, settles)])
    cases = []
    for i, s in zip(numbers, swap):
        swaps = F.col(f"__swaps{i}") - s
        settled = (F.col(f"__last{i}.case") + swaps - F.col(f"__last{i}.__swaps{i}")) % 2
        cases += [F.coalesce(settled, swaps % 2).alias(f"__out_case{i}"), F.coalesce(settled, (swaps + 1) % 2).alias(f"__in_case{i}")]
    return rows.select("*", *cases).drop(*[f"{name}{i}" for i in numbers for name in ("__swaps", "__last")])


def _after(case: str, i: int) -> Column:
    return F.when(F.col(f"{case}{i}") == 0, F.col(f"__out{i}")).otherwise(F.col(f"__in{i}"))


def windowed_lines(lines: DataFrame, block_size: int = 4096, separators: str = ",;") -> DataFrame:
    """Lines with their place in records, for each separator and each case before their block."""
    body = _clean_lines(lines)
    quoted = F.contains("text", F.lit('"'))
    rest = F.regexp_replace("text", _REST, "x")
    for i, separator in enumerate(separators):
        body = body.withColumn(f"__out{i}", F.when(quoted, _ends_inside(F.col("text"), separator)).otherwise(0))
        body = body.withColumn(f"__in{i}", F.when(quoted & F.col("text").rlike(_REST), _ends_inside(rest, separator)).otherwise(1))
    body = body.withColumn("__block", F.floor(F.col("line_no") / F.lit(block_size)))
    block = [*FILE_KEY, "__block"]
    body = body.repartition(*block)
    upto = Window.partitionBy(*block).orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbers = range(len(separators))
    body = _with_cases(body, block, "line_no", numbers)
    starts = lambda case: F.when(F.col("trailing"), 0).otherwise(1 - F.col(case))
    return body.select("*", *[F.sum(starts(f"{case}_case{i}")).over(upto).alias(f"{case}_records{i}") for i in numbers for case in ("__out", "__in")])


def _blocks(windowed: DataFrame, separators: str) -> DataFrame:
    """Per block: its file's separator, whether it starts inside a quoted field, and the records before it."""
    numbers = range(len(separators))
    blocks = windowed.groupBy(*FILE_KEY, "__block").agg(
        F.max("received_at").alias("__received"),
        F.sum(count_char("text", ",")).alias("__commas"),
        F.sum(count_char("text", ";")).alias("__semicolons"),
        *[F.max_by(_after(f"{case}_case", i), "line_no").alias(f"{case}{i}") for i in numbers for case in ("__out", "__in")],
        *[F.max(f"{case}_records{i}").alias(f"{case}_records{i}") for i in numbers for case in ("__out", "__in")],
    )
    file = Window.partitionBy(*FILE_KEY)
    for column, total in (("__commas", F.sum), ("__semicolons", F.sum), ("__received", F.max)):
        blocks = blocks.withColumn(column, total(column).over(file))
    blocks = _with_cases(blocks, list(FILE_KEY), "__block", numbers)
    own = F.lit(separators)
    if len(separators) > 1:
        own = chosen_delimiter("__commas", "__semicolons")
    blocks = blocks.withColumn("__separator", own)
    records = _of_own(separators, lambda i: F.when(F.col(f"__out_case{i}") == 0, F.col(f"__out_records{i}")).otherwise(F.col(f"__in_records{i}")))
    before = file.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(
        *FILE_KEY,
        "__block",
        "__separator",
        _of_own(separators, lambda i: F.col(f"__out_case{i}")).alias("__start"),
        F.coalesce(F.sum(records).over(before), F.lit(0)).alias("__offset"),
        "__received",
    )


def _of_own(separators: str, value: Callable[[int], Column]) -> Column:
    """``value`` of the file's own separator."""
    return F.coalesce(*[F.when(F.col("__separator") == s, value(i)) for i, s in enumerate(separators)])


def records_of(windowed: DataFrame, separators: str = ",;") -> DataFrame:
    """One row per CSV record of every file in ``windowed``, which ``windowed_lines`` gave for the same ``separators``.

    A file counts as received with the last of its lines.

    Loose files drop each line's trailing ``\\r``; archive members keep inner
    ``\\r\\n`` breaks of multi-line records and drop only the record's final
    ``\\r``. A byte order mark at the start of line 1 is dropped, blank records
    are kept as ''.
    """
    j = windowed.join(_blocks(windowed, separators), [*FILE_KEY, "__block"], "inner").where(~F.col("trailing"))
    outside = F.col("__start") == 0

    def by_start(value: Callable[[str, int], Column]) -> Column:
        return _of_own(separators, lambda i: F.when(outside, value("__out", i)).otherwise(value("__in", i)))

    starts = by_start(lambda case, i: F.col(f"{case}_case{i}")) == 0
    closes = by_start(lambda case, i: _after(f"{case}_case", i)) == 0
    record_no = F.col("__offset") + by_start(lambda case, i: F.col(f"{case}_records{i}"))
    j = j.select(
        *FILE_KEY,
        F.col("__received").alias("received_at"),
        "line_no",
        "text",
        record_no.alias("record_no"),
        (starts & closes).alias("__single"),
    )

    single = j.filter("__single").select(
        *FILE_KEY, "received_at", "record_no", F.col("line_no").alias("first_line_no"), "text"
    )
    multi = j.filter(~F.col("__single")).groupBy(*FILE_KEY, "record_no").agg(
        F.max("received_at").alias("received_at"),
        F.min("line_no").alias("first_line_no"),
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("line_no", "text"))), lambda p: p["text"]), "\n"
        ).alias("text"),
    )
    both = single.unionByName(multi)
    text = F.when(F.col("source") == "archive", _without_return(F.col("text"))).otherwise(F.col("text"))
    return both.select(
        *FILE_KEY,
        "received_at",
        F.col("record_no").cast("int").alias("record_no"),
        F.col("first_line_no").cast("int").alias("first_line_no"),
        text.alias("text"),
    )


def file_records(
    lines: DataFrame, block_size: int = 4096, separators: str = ",;", keep: Callable[[DataFrame], DataFrame] = reuse
) -> DataFrame:
    """One row per CSV record of every file in ``lines`` (the common line shape).

    Fields begin after the file's own delimiter: the one of ``separators``, or what its
    counts of commas and semicolons say. ``keep`` caches the windowed lines.
    """
    return records_of(keep(windowed_lines(lines, block_size, separators)), separators)
