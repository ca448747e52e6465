"""The company register: typing and register-only data-quality findings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import parse_datetime, parse_money

TYPED_REGISTER_COLUMNS = (
    "row_no",
    "account_name",
    "datetime",
    "transaction_id",
    "provider_id",
    "provider_name",
    "operation_type",
    "currency",
    "amount",
    "commission",
    "commentary",
)

MISSING_PROVIDER = "nan"


def label_missing_provider(register: DataFrame, label: str = MISSING_PROVIDER) -> DataFrame:
    """A missing provider becomes the text ``label``, which keeps client payouts in the reports."""
    return register.withColumn("provider_name", F.coalesce(F.col("provider_name"), F.lit(label)))


def cast_register(register: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Type the raw all-text register into its declared schema, after the ``extra`` columns. No row is dropped."""
    return register.select(
        *extra,
        F.col("row_no").cast("bigint").alias("row_no"),
        "account_name",
        parse_datetime("datetime").alias("datetime"),
        "transaction_id",
        "provider_id",
        "provider_name",
        "operation_type",
        "currency",
        parse_money("amount").alias("amount"),
        parse_money("commission").alias("commission"),
        "commentary",
    )


def typed_register(register_entries: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The typed register: missing providers labelled, datetimes and money parsed."""
    return cast_register(label_missing_provider(register_entries), extra)


def account_suffix_mismatch(typed: DataFrame) -> DataFrame:
    """Entries whose account name does not end in '_' followed by their currency."""
    s = typed.filter(F.col("account_name").isNotNull() & F.col("currency").isNotNull())
    return s.filter(~F.col("account_name").endswith(F.concat(F.lit("_"), F.col("currency")))).select(
        "row_no", "account_name", "currency"
    )


def duplicate_register_ids(typed: DataFrame) -> DataFrame:
    """Transaction ids held by more than one entry, and how many distinct entries share each.

    ``variants`` counts distinct combinations of all other columns (NULLs
    equal), so 1 means the id is only ever repeated by exact copies. Two
    partial-aggregating group-bys keep a very common id from landing whole in
    one task.
    """
    others = [c for c in TYPED_REGISTER_COLUMNS if c not in ("row_no", "transaction_id")]
    s = typed.filter(F.col("transaction_id").isNotNull())
    per_variant = s.groupBy("transaction_id", *others).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_variant.groupBy("transaction_id")
        .agg(F.sum("__n").alias("entries"), F.count(F.lit(1)).alias("variants"))
        .filter(F.col("entries") > 1)
    )


def company_payout_tariff(tariffs: DataFrame, providers: DataFrame) -> DataFrame:
    """The company's own client tariff per currency: (currency, payout_price)."""
    company = providers.filter(F.col("kind") == "company").select(F.col("provider_name").alias("bank"))
    return tariffs.join(company, "bank", "left_semi").select("currency", "payout_price")


def client_commission_audit(
    typed: DataFrame, tariffs: DataFrame, providers: DataFrame, tolerance: str = "0.005"
) -> DataFrame:
    """Commission charged on each client payout against the company's own rate."""
    payouts = typed.filter(
        (F.col("operation_type") == "outcome") & (F.col("provider_name") == MISSING_PROVIDER)
    )
    rates = company_payout_tariff(tariffs, providers)
    joined = payouts.join(rates, "currency", "left")
    variance = (F.col("commission") - F.col("amount") * F.col("payout_price")).cast("decimal(38,10)")
    return joined.select(
        "row_no",
        "currency",
        "amount",
        "commission",
        "payout_price",
        variance.alias("commission_variance"),
        F.coalesce(F.abs(variance) <= F.lit(tolerance).cast("decimal(10,6)"), F.lit(False)).alias(
            "is_within_tolerance"
        ),
    )


def counted_entries(typed: DataFrame) -> DataFrame:
    """Income and outcome of known accounts at known times; entries exported twice come once, under their lowest ``row_no``."""
    moved = typed.filter(F.col("operation_type").isin("income", "outcome")).dropna(subset=["account_name", "currency", "datetime"])
    return moved.groupBy(*[c for c in TYPED_REGISTER_COLUMNS if c != "row_no"]).agg(F.min("row_no").alias("row_no"))


def client_balances(typed: DataFrame) -> DataFrame:
    """Money owed to each client account at the end of every month in which it moved.

    Income pays in; outcome and its commission pay out. A NULL amount or commission counts as 0.
    """
    once = counted_entries(typed)
    amount, commission = (F.coalesce(c, F.lit(0)) for c in ("amount", "commission"))
    is_income = F.col("operation_type") == "income"
    months = once.groupBy("account_name", "currency", F.date_format("datetime", "yyyy-MM").alias("year_month")).agg(
        F.sum(F.when(is_income, amount).otherwise(0)).cast("decimal(38,4)").alias("paid_in"),
        F.sum(F.when(is_income, 0).otherwise(amount + commission)).cast("decimal(38,4)").alias("paid_out"),
    )
    upto = Window.partitionBy("account_name", "currency").orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.sum(F.col("paid_in") - F.col("paid_out")).over(upto).cast("decimal(38,4)")
    return months.withColumn("balance", balance).withColumn("is_overdrawn", F.col("balance") < 0)


def income_without_statements(income: DataFrame, statements: DataFrame, providers: DataFrame) -> DataFrame:
    """Banks and months with register income for which no statement movement was delivered.

    ``income`` needs ``provider_name``, ``datetime`` and ``operation_type``. Bank names are
    compared without case and outer spaces.
    """
    bank = F.lower(F.trim("provider_name")).alias("__bank")
    month = F.date_format("datetime", "yyyy-MM").alias("year_month")
    earned = income.filter((F.col("operation_type") == "income") & F.col("datetime").isNotNull())
    earned = earned.groupBy(bank, month).agg(F.count(F.lit(1)).alias("entries"))
    banks = providers.filter(F.col("kind") == "bank").select(bank, "provider_name")
    covered = statements.filter(F.col("datetime").isNotNull()).select(bank, month).distinct()
    return earned.join(banks, "__bank").join(covered, ["__bank", "year_month"], "left_anti").select("provider_name", "year_month", "entries")
