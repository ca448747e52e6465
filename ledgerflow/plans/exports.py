"""CSV export of the consolidated statements, readable back without loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.operators.statements import BUSINESS_COLUMNS
from ledgerflow.sources.sinks import read_csv_table, write_table

STATEMENT_CSV_SCHEMA = T.StructType(
    [
        T.StructField("account_name", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("provider_name", T.StringType()),
        T.StructField("client_name", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("credit", T.DecimalType(18, 4)),
        T.StructField("debit", T.DecimalType(18, 4)),
        T.StructField("commission", T.DecimalType(18, 4)),
        T.StructField("description", T.StringType()),
    ]
)


def export_statements_csv(spark: SparkSession, statements: DataFrame, path: str) -> DataFrame:
    """Write the ten business columns as CSV with a header and read them back typed."""
    version = write_table(statements.select(*BUSINESS_COLUMNS), path, format="csv")
    return read_csv_table(spark, version, STATEMENT_CSV_SCHEMA)
