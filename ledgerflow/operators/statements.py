"""From statement files to one typed statements table.

Each bank delivers CSV files in its own dialect: ``,`` or ``;`` as delimiter,
five preamble records, then a header whose columns may come in any order, and
one of two amount layouts (a ``Debi/Credit`` flag with one ``amount``, or
separate ``debit`` and ``credit`` columns). The steps below detect each file's
dialect from its own text, parse every record against its file's header and
harmonise both layouts into one table. All of it is native Spark work: per-file
facts are small aggregates joined back on the file key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import (
    csv_fields,
    normalize_decimal_comma,
    parse_datetime,
    parse_money,
)
from ledgerflow.sources.records import FILE_KEY, chosen_delimiter, count_char

PREAMBLE_RECORDS = 5
HEADER_RECORD = PREAMBLE_RECORDS + 1

COMMON_COLUMNS = (
    "account_name",
    "datetime",
    "transaction_id",
    "provider_name",
    "client_name",
    "currency",
    "commission",
)

STATEMENT_COLUMNS = (
    "member",
    "record_no",
    "account_name",
    "datetime",
    "transaction_id",
    "provider_name",
    "client_name",
    "currency",
    "credit",
    "debit",
    "commission",
    "description",
)

BUSINESS_COLUMNS = STATEMENT_COLUMNS[2:]


def file_delimiters(lines: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Per file: commas and semicolons over its whole text, and the delimiter.

    ``,`` wins only when commas strictly outnumber semicolons, so a tie or an
    empty file gives ``;``. Pass ``delimiter`` to force one for every file.
    """
    counts = lines.groupBy(*FILE_KEY).agg(
        F.coalesce(F.sum(count_char("text", ",")), F.lit(0)).cast("bigint").alias("commas"),
        F.coalesce(F.sum(count_char("text", ";")), F.lit(0)).cast("bigint").alias("semicolons"),
    )
    chosen = F.lit(delimiter) if delimiter else chosen_delimiter("commas", "semicolons")
    return counts.withColumn("delimiter", chosen)


def _has(header, name: str):
    return F.coalesce(F.array_contains(header, name), F.lit(False))


def _layout(header):
    return (
        F.when(_has(header, "Debi/Credit") & _has(header, "amount"), "flag")
        .when(_has(header, "debit") & _has(header, "credit"), "two_column")
        .otherwise("unknown")
    )


def _description_column(header):
    return F.when(_has(header, "payment info"), "payment info").when(
        _has(header, "description"), "description"
    )


def file_headers(records: DataFrame, delimiters: DataFrame) -> DataFrame:
    """Per file: its header (the sixth record), amount layout and description column."""
    per_file = records.groupBy(*FILE_KEY).agg(
        F.max(F.when(F.col("record_no") == HEADER_RECORD, F.col("text"))).alias("__header_text"),
        F.max((F.col("record_no") == HEADER_RECORD).cast("int")).alias("__has_header"),
        F.count_if((F.col("record_no") > HEADER_RECORD) & (F.col("text") != "")).alias("__data"),
    )
    joined = delimiters.join(per_file, list(FILE_KEY), "left")
    has_header = F.coalesce(F.col("__has_header"), F.lit(0)) == 1
    header = F.when(has_header, csv_fields(F.col("__header_text"), F.col("delimiter")))
    out = joined.select(*FILE_KEY, "delimiter", header.alias("header"), has_header.alias("__ok"), "__data")
    return out.select(
        *FILE_KEY,
        "delimiter",
        "header",
        F.when(F.col("__ok"), _layout(F.col("header"))).otherwise("unknown").alias("layout"),
        F.when(F.col("__ok"), _description_column(F.col("header"))).alias("description_column"),
        F.when(F.col("__ok"), F.coalesce(F.col("__data"), F.lit(0))).otherwise(0).cast("bigint").alias("data_records"),
    )


def unreadable_files(headers: DataFrame) -> DataFrame:
    """Files whose rows cannot be consolidated, each with the first reason that applies."""
    header = F.col("header")
    missing = F.exists(
        F.array(*[F.lit(c) for c in COMMON_COLUMNS]),
        lambda c: ~F.coalesce(F.array_contains(header, c), F.lit(False)),
    )
    reason = (
        F.when(header.isNull(), "no_header")
        .when(missing, "missing_columns")
        .when(F.col("layout") == "unknown", "no_amount_layout")
        .when(F.col("description_column").isNull(), "no_description")
    )
    return headers.select(*FILE_KEY, reason.alias("reason")).filter(F.col("reason").isNotNull())


def _place(header, name):
    """Where the header has the column ``name``, from 0; NULL when absent.

    A header that names a column twice takes the later one, as a dictionary
    keyed by header name does.
    """
    from_end = F.array_position(F.reverse(header), name)
    return F.when(from_end > 0, F.size(header) - from_end)


def raw_statements(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Data records parsed by their file's header, both layouts harmonised, still text.

    Every non-blank record after the header gives one row. ``debit`` and
    ``credit`` come from the flag (``C``/``D``; anything else gives NULL to
    both) or from the two columns; ``description`` from ``payment info`` or
    ``description``; ``commission`` has its decimal commas turned into points.
    """
    data = records.filter((F.col("record_no") > HEADER_RECORD) & (F.col("text") != ""))
    h, is_flag = F.col("header"), F.col("layout") == "flag"
    places = {
        **{c: _place(h, c) for c in COMMON_COLUMNS},
        "flag": F.when(is_flag, _place(h, "Debi/Credit")),
        "credit": F.when(is_flag, _place(h, "amount")).otherwise(_place(h, "credit")),
        "debit": F.when(is_flag, _place(h, "amount")).otherwise(_place(h, "debit")),
        "description": _place(h, F.col("description_column")),
    }
    # Found once per file: a record then only looks its values up.
    info = headers.filter(h.isNotNull()).select(
        *FILE_KEY, "delimiter", is_flag.alias("__is_flag"), *[place.alias(f"__at_{c}") for c, place in places.items()]
    )
    parsed = data.join(info, list(FILE_KEY), "inner").withColumn(
        "__fields", csv_fields(F.col("text"), F.col("delimiter"))
    )

    def field(name: str):
        return F.coalesce(F.get("__fields", F.col(f"__at_{name}")), F.lit(""))

    def amount(name: str, own: str, other: str):
        has_own = ~F.col("__is_flag") | (field("flag") == own)
        return F.when(has_own, field(name)).when(field("flag") == other, "0")

    return parsed.select(
        "source",
        "source_id",
        F.col("member").alias("member_path"),
        F.substring_index(F.col("member"), "/", -1).alias("member"),
        "received_at",
        "record_no",
        *[field(c).alias(c) for c in COMMON_COLUMNS if c != "commission"],
        amount("credit", "C", "D").alias("credit"),
        amount("debit", "D", "C").alias("debit"),
        normalize_decimal_comma(field("commission")).alias("commission"),
        field("description").alias("description"),
    )


def cast_statements(raw: DataFrame, keep_source: bool = False) -> DataFrame:
    """Type the harmonised statements: timestamps and exact money, text kept as is."""
    extra = ["source", "source_id", "received_at"] if keep_source else []
    return raw.select(
        *extra,
        "member",
        "record_no",
        "account_name",
        parse_datetime("datetime").alias("datetime"),
        "transaction_id",
        "provider_name",
        "client_name",
        "currency",
        parse_money("credit").alias("credit"),
        parse_money("debit").alias("debit"),
        parse_money("commission").alias("commission"),
        "description",
    )


def repeated_statement_rows(statements: DataFrame) -> DataFrame:
    """Movements that occur more than once (all ten business columns equal, NULLs equal)."""
    return (
        statements.groupBy(*BUSINESS_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("member").alias("members"))
        .filter(F.col("copies") > 1)
    )


def client_name_variants(statements: DataFrame) -> DataFrame:
    """Client names that differ only by case or surrounding blanks."""
    named = statements.filter(F.col("client_name").isNotNull())
    normalised = F.lower(F.regexp_replace("client_name", r"^\s+|\s+$", ""))
    per_spelling = named.groupBy(normalised.alias("normalised"), "client_name").agg(
        F.count(F.lit(1)).alias("__n")
    )
    return (
        per_spelling.groupBy("normalised")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("__n").alias("rows"))
        .filter(F.col("spellings") > 1)
    )


def late_statement_rows(statements_with_source: DataFrame, grace_days: int = 5) -> DataFrame:
    """Movements delivered more than ``grace_days`` after their month closed."""
    s = statements_with_source.filter(F.col("datetime").isNotNull())
    month_end = F.add_months(F.date_trunc("month", "datetime"), 1).cast("timestamp_ntz")
    s = s.withColumn("__end", month_end)
    due = F.col("__end") + F.make_dt_interval(F.lit(grace_days))
    # Whole days between two zone-less times; the difference is positive here,
    # so truncation is rounding down.
    days = F.timestamp_diff("DAY", F.col("__end"), F.col("received_at"))
    return s.filter(F.col("received_at") > due).select(
        "member",
        "record_no",
        F.date_format("datetime", "yyyy-MM").alias("year_month"),
        "received_at",
        days.cast("int").alias("days_late"),
    )


def file_digests(lines: DataFrame) -> DataFrame:
    """Per file: its delivery time, number of lines and characters, and 240 bits that stand for its text.

    Each line's SHA-256, taken with its number, goes into the file's digest by exclusive or,
    so lines may be combined in any order and each task sends on one row per file.
    """
    line = F.sha2(F.concat_ws(":", F.col("line_no").cast("string"), "text"), 256)
    hashed = lines.select(*FILE_KEY, "received_at", "text", line.alias("__line"))
    parts = [F.bit_xor(F.conv(F.substring("__line", 1 + 15 * i, 15), 16, 10).cast("bigint")) for i in range(4)]
    return hashed.groupBy(*FILE_KEY).agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.length("text")).alias("n_chars"),
        *[part.alias(f"digest{i}") for i, part in enumerate(parts)],
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files whose whole text equals that of a file delivered earlier, with the first such file."""
    files = file_digests(lines)
    equal = [c for c in files.columns if c.startswith(("n_", "digest"))]
    place = ["received_at", *FILE_KEY]
    first = files.groupBy(*equal).agg(F.min(F.struct(*place)).alias("original"), F.count(F.lit(1)).alias("copies"))
    copies = files.join(first.filter("copies > 1"), equal).filter(F.struct(*place) != F.col("original"))
    return copies.select(*FILE_KEY, *[F.col(f"original.{c}").alias(f"original_{c}") for c in FILE_KEY])


__all__ = [
    "BUSINESS_COLUMNS",
    "COMMON_COLUMNS",
    "STATEMENT_COLUMNS",
    "cast_statements",
    "client_name_variants",
    "file_delimiters",
    "file_digests",
    "file_headers",
    "late_statement_rows",
    "raw_statements",
    "redelivered_files",
    "repeated_statement_rows",
    "unreadable_files",
]
