"""Field validation of statements and register as tables of error messages.

Validation never removes rows. Each table gets one error row per failed
(row, field), a per-table verdict, and counts per field. The rules are the
column predicates in ``ledgerflow.functions.rules``; the currency check joins
the currency code table, which is small and fixed, so Spark broadcasts it.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import rules

STATEMENTS_LABEL = "Merging and Validating Banks' Records"
REGISTER_LABEL = "Register Validation"

ERROR_COLUMNS = ("label", "row_key", "field", "value", "message")

SUMMARY_SCHEMA = "label string, n_rows bigint, n_errors bigint, is_valid boolean"


class ValidationError(RuntimeError):
    """Raised by the strict gate when an input table has too many validation errors."""


def _known_currency(df: DataFrame, currency_codes: DataFrame, column: str = "currency") -> DataFrame:
    codes = currency_codes.select(F.col("code").alias("__code")).distinct()
    joined = df.join(codes, df[column] == codes["__code"], "left")
    return joined.withColumn("__known", F.col("__code").isNotNull()).drop("__code")


def statement_checks(raw: DataFrame) -> list[tuple[str, Column]]:
    """(field, passes) for the consolidated statements, on raw text."""
    return [
        ("account_name", rules.validate_account_name("account_name")),
        ("datetime", rules.validate_datetime("datetime")),
        ("transaction_id", rules.validate_transaction_id("transaction_id")),
        ("provider_name", rules.validate_provider_name("provider_name")),
        ("currency", rules.validate_currency("currency", F.col("__known"))),
        ("debit", rules.validate_amount("debit")),
        ("credit", rules.validate_amount("credit")),
        ("commission", rules.validate_amount("commission")),
        ("client_name", rules.validate_client_name("client_name")),
        ("description", rules.validate_description("description")),
    ]


def register_checks(raw: DataFrame) -> list[tuple[str, Column]]:
    """(field, passes) for the raw register after the missing-provider label."""
    return [
        ("account_name", rules.validate_account_name("account_name")),
        ("datetime", rules.validate_datetime("datetime")),
        ("transaction_id", rules.validate_transaction_id("transaction_id")),
        ("provider_name", rules.validate_provider_name("provider_name")),
        ("currency", rules.validate_currency("currency", F.col("__known"))),
        ("provider_id", rules.validate_provider_id("provider_id")),
        ("operation_type", rules.validate_operation_type("operation_type")),
        ("amount", rules.validate_amount("amount", nullable=True)),
        ("commission", rules.validate_amount("commission", nullable=True)),
        ("commentary", rules.validate_commentary("commentary")),
    ]


def _message(label: str, row_key: Column, field: Column, value: Column) -> Column:
    """``{label} Row {row_key}: Invalid {field} '{value}'``; a missing value shows as ``'null'``."""
    return F.concat(F.lit(f"{label} Row "), row_key, F.lit(": Invalid "), field, F.lit(" '"), F.coalesce(value, F.lit("null")), F.lit("'"))


def validation_errors(
    df: DataFrame, label: str, row_key: Column, checks: Sequence[tuple[str, Column]], extra: Sequence[str] = ()
) -> DataFrame:
    """One row per failed (row, field): the ``extra`` columns, label, row_key, field, raw value, message.

    Only checks whose field is a column of ``df`` run, so one rule set serves
    tables with and without optional columns.
    """
    present = [(f, ok) for f, ok in checks if f in df.columns]
    failures = F.array(
        *[
            F.when(~ok, F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")))
            for f, ok in present
        ]
    )
    # Few rows fail, so only those get a list of their failures.
    failing = df.filter(~reduce(and_, [ok for _, ok in present]))
    exploded = failing.select(*extra, row_key.alias("row_key"), F.explode(failures).alias("e")).filter(F.col("e").isNotNull())
    return exploded.select(
        *extra,
        F.lit(label).alias("label"),
        "row_key",
        F.col("e.field").alias("field"),
        F.col("e.value").alias("value"),
        _message(label, F.col("row_key"), F.col("e.field"), F.col("e.value")).alias("message"),
    )


def error_count(checks: Sequence[tuple[str, Column]], columns: Sequence[str]) -> Column:
    """Number of failed checks in the row, as an int column."""
    terms = [F.when(~ok, 1).otherwise(0) for f, ok in checks if f in columns]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def statement_row_key() -> Column:
    return F.concat(F.col("member"), F.lit(":"), F.col("record_no").cast("string"))


def register_row_key() -> Column:
    return F.col("row_no").cast("string")


def statement_validation_errors(raw_statements: DataFrame, currency_codes: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Every failed field check of the consolidated statements (raw text)."""
    df = _known_currency(raw_statements, currency_codes)
    return validation_errors(df, STATEMENTS_LABEL, statement_row_key(), statement_checks(df), extra)


def register_validation_errors(register_entries: DataFrame, currency_codes: DataFrame) -> DataFrame:
    """Every failed field check of the raw register (missing provider labelled first)."""
    df = register_entries.withColumn("provider_name", F.coalesce(F.col("provider_name"), F.lit("nan")))
    df = _known_currency(df, currency_codes)
    return validation_errors(df, REGISTER_LABEL, register_row_key(), register_checks(df))


def _summary(df: DataFrame, label: str, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(error_count(checks, df.columns)), F.lit(0)).cast("bigint").alias("n_errors"),
    ).select(
        F.lit(label).alias("label"),
        "n_rows",
        "n_errors",
        (F.col("n_errors") == 0).alias("is_valid"),
    )


def counted_summary(
    spark: SparkSession, statements: DataFrame, statement_errors: DataFrame, register: DataFrame, register_errors: DataFrame
) -> DataFrame:
    """``validation_summary`` from both tables and their error rows, which are only counted."""
    rows = []
    for label, table, errors in ((STATEMENTS_LABEL, statements, statement_errors), (REGISTER_LABEL, register, register_errors)):
        n_errors = errors.count()
        rows.append((label, table.count(), n_errors, n_errors == 0))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def validation_summary(
    raw_statements: DataFrame, register_entries: DataFrame, currency_codes: DataFrame
) -> DataFrame:
    """One verdict per table: rows checked, errors found, valid when there are none.

    Counted with one global aggregate per table over the per-row number of
    failed checks, without materialising the error rows.
    """
    s = _known_currency(raw_statements, currency_codes)
    r = register_entries.withColumn("provider_name", F.coalesce(F.col("provider_name"), F.lit("nan")))
    r = _known_currency(r, currency_codes)
    return _summary(s, STATEMENTS_LABEL, statement_checks(s)).unionByName(
        _summary(r, REGISTER_LABEL, register_checks(r))
    )


def validation_error_counts(*error_tables: DataFrame) -> DataFrame:
    """Errors and distinct failing values per (label, field); NULL counts as one value."""
    errors = error_tables[0]
    for t in error_tables[1:]:
        errors = errors.unionByName(t)
    per_value = errors.groupBy("label", "field", "value").agg(F.count(F.lit(1)).alias("__n"))
    return per_value.groupBy("label", "field").agg(
        F.sum("__n").cast("bigint").alias("errors"), F.count(F.lit(1)).alias("distinct_values")
    )


def accepted(row: Row, max_error_share: float) -> bool:
    """Whether a table's errors are at most that share of its rows."""
    return row["n_errors"] <= Decimal(str(max_error_share)) * row["n_rows"]


def require_accepted(summary_rows: list[Row], max_error_share: float) -> None:
    """Raise ``ValidationError`` naming each table with too many errors, and their number."""
    bad = [r for r in summary_rows if not accepted(r, max_error_share)]
    if bad:
        detail = "; ".join(f"{r['label']}: {r['n_errors']} errors" for r in bad)
        raise ValidationError(f"validation failed, nothing written ({detail})")
