"""Ledger measures, the monthly base table and the two turnover reports.

The reports are driven by the register: every register entry is enriched with
the bank commission of the credit it booked (by transaction id), its monthly
tariff fee, its month and client, and eight income/outcome measures. The
monthly base aggregates them per month, provider and currency; Report 1 and
Report 2 roll the base up per month and currency. Both levels use Spark's
partial (map-side) aggregation, and all money stays in exact decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import MONEY, client_from_account, year_month
from ledgerflow.operators.audit import attach_tariff

SUM = "decimal(38,4)"

MEASURES = (
    "income_operations",
    "income_commissions",
    "outcome_operations",
    "outcome_commissions",
    "outcome_service_banks",
    "income_service_customers",
)

REPORT2_TYPES = (
    "income_operations",
    "income_commissions",
    "outcome_operations",
    "outcome_commissions",
    "outcome_service_banks",
)

ALL_TYPES = REPORT2_TYPES + ("income_service_customers",)

REPORT1_TITLE = "Monthly turnover: income, outcome and balance per currency"
REPORT2_TITLE = "Monthly turnover by component and currency"

BASE_COLUMNS = (
    "year_month",
    "provider_name",
    "currency",
    "income_operations",
    "income_commissions",
    "income_service_customers",
    "outcome_operations",
    "outcome_commissions",
    "outcome_service_banks",
    "outcome",
    "income",
)


def attach_bank_commission(typed: DataFrame, audit: DataFrame) -> DataFrame:
    """Every register entry with each audit row booked under its transaction id.

    """
    return attach_by_transaction(
        typed,
        audit.select(
            "transaction_id_register",
            F.col("member").alias("credit_member"),
            F.col("record_no").alias("credit_record_no"),
            F.col("register_row_no").alias("audit_register_row_no"),
            "commission_banks",
        ),
    )


def attach_by_transaction(entries: DataFrame, credits: DataFrame, also: Column | None = None) -> DataFrame:
    """Every register entry with each of ``credits`` booked under its transaction id, where ``also`` holds too.

    Credits without a register id are dropped before the join (they can
    never match), and register entries without an id get a per-row salt so
    they do not gather in one shuffle partition.
    """
    a = credits.filter(F.col("transaction_id_register").isNotNull()).withColumnRenamed("transaction_id_register", "__tx")
    a = a.withColumn("__salt_a", F.lit(0).cast("bigint"))
    r = entries.withColumn(
        "__salt_r",
        F.when(F.col("transaction_id").isNull(), F.xxhash64("row_no")).otherwise(F.lit(0).cast("bigint")),
    )
    cond = (F.col("transaction_id") == F.col("__tx")) & (F.col("__salt_r") == F.col("__salt_a"))
    return r.join(a, cond if also is None else cond & also, "left").drop("__tx", "__salt_a", "__salt_r")


def ledger_measures(typed: DataFrame, audit: DataFrame, tariffs: DataFrame, providers: DataFrame) -> DataFrame:
    """The enriched ledger: one row per register entry and booked credit, with its measures."""
    keep = ["row_no", "credit_member", "credit_record_no", "audit_register_row_no"]
    return measures(attach_bank_commission(typed, audit), tariffs, providers, keep)


def entry_totals(typed: DataFrame, audit: DataFrame, tariffs: DataFrame, providers: DataFrame) -> DataFrame:
    """The ledger with one row per register entry: its measures summed over its booked credits.

    Sums over it equal those over ``ledger_measures``. Credits are added up per transaction id
    before they meet the register, so an id that many entries and credits share makes no
    row per pair, and no task gathers its credits.
    """
    booked = audit.groupBy("transaction_id_register").agg(
        F.count(F.lit(1)).alias("copies"), F.sum("commission_banks").cast(SUM).alias("commission_banks"))
    entries = attach_by_transaction(typed, booked).fillna(1, ["copies"])
    for column in ("amount", "commission"):
        entries = entries.withColumn(column, (F.col(column) * F.col("copies")).cast(SUM))
    return measures(entries, tariffs, providers, ["row_no"], F.col("copies"))


def measures(entries: DataFrame, tariffs: DataFrame, providers: DataFrame, keep: Sequence[str] = (), copies: Column | int = 1) -> DataFrame:
    """Measures of register entries that have their ``commission_banks``, after the columns to ``keep``.

    Each entry stands for ``copies`` ledger rows, over which its money is already summed.

    The company is the provider of kind ``company`` and the banks those of
    kind ``bank``; the ``nan`` label of client payouts is neither. Each
    measure is 0 when its condition fails and NULL when its input is NULL.
    """
    enriched = attach_tariff(entries, tariffs)
    kinds = providers.select(F.col("provider_name").alias("__p_name"), F.col("kind").alias("__kind"))
    enriched = enriched.join(kinds, enriched["provider_name"] == kinds["__p_name"], "left")

    is_income = F.col("operation_type") == "income"
    is_outcome = F.col("operation_type") == "outcome"
    is_company = F.coalesce(F.col("__kind") == "company", F.lit(False))
    is_bank = F.coalesce(F.col("__kind") == "bank", F.lit(False))
    price = F.coalesce(F.col("price_per_month"), F.lit(0).cast(MONEY))
    money = entries.schema["amount"].dataType
    zero = F.lit(0).cast(money)

    m = {
        "income_operations": F.when(is_income, F.col("amount")).otherwise(zero),
        "income_commissions": F.when(is_outcome, F.col("commission")).otherwise(zero),
        "outcome_operations": F.when(is_outcome & ~is_company, F.col("amount")).otherwise(zero),
        "outcome_commissions": F.when(is_income, F.col("commission_banks")).otherwise(zero),
        "outcome_service_banks": F.when(is_bank, price).otherwise(zero),
        "income_service_customers": F.when(is_company, price * copies).otherwise(zero),
    }
    out = enriched.select(
        *keep,
        year_month("datetime").alias("year_month"),
        client_from_account("account_name").alias("client"),
        "provider_name",
        "currency",
        "operation_type",
        "amount",
        "commission",
        "commission_banks",
        price.cast(MONEY).alias("price_per_month"),
        *[v.cast(money).alias(k) for k, v in m.items()],
    )
    return out.withColumn(
        "income", (F.col("income_operations") + F.col("income_commissions")).cast(money)
    ).withColumn("outcome", (F.col("outcome_commissions") + F.col("outcome_operations")).cast(money))


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM)


def monthly_base(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Income and outcome components per month, provider and currency, and for each value of the columns ``by``.

    The bank's monthly fee is the maximum over the group, so it counts once
    per month and currency; the customer fee is summed, once per row.
    """
    s = ledger.filter(F.col("year_month").isNotNull() & F.col("currency").isNotNull())
    agg = s.groupBy(*by, "year_month", "provider_name", "currency").agg(
        _sum0("income_operations").alias("income_operations"),
        _sum0("income_commissions").alias("income_commissions"),
        _sum0("income_service_customers").alias("income_service_customers"),
        _sum0("outcome_operations").alias("outcome_operations"),
        _sum0("outcome_commissions").alias("outcome_commissions"),
        F.coalesce(F.max("outcome_service_banks"), F.lit(0)).cast(SUM).alias("outcome_service_banks"),
        _sum0("outcome").alias("__outcome"),
        _sum0("income").alias("__income"),
    )
    return agg.select(
        *by,
        *BASE_COLUMNS[:-2],
        (F.col("__outcome") + F.col("outcome_service_banks")).cast(SUM).alias("outcome"),
        (F.col("__income") + F.col("income_service_customers")).cast(SUM).alias("income"),
    )


def turnover_report(base: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report 1: income, outcome and balance per month and currency (balance of that month alone)."""
    agg = base.groupBy(*by, "year_month", "currency").agg(_sum0("income").alias("income"), _sum0("outcome").alias("outcome"))
    return agg.withColumn("balance", (F.col("income") - F.col("outcome")).cast(SUM))


def aggregate_by_type(base: DataFrame, bank_fee: str = "max") -> DataFrame:
    """Per month and currency: the component sums; the bank fee by ``max`` or ``sum``."""
    fee = F.max("outcome_service_banks") if bank_fee == "max" else F.sum("outcome_service_banks")
    return base.groupBy("year_month", "currency").agg(
        _sum0("income_operations").alias("income_operations"),
        _sum0("income_commissions").alias("income_commissions"),
        _sum0("income_service_customers").alias("income_service_customers"),
        _sum0("outcome_operations").alias("outcome_operations"),
        _sum0("outcome_commissions").alias("outcome_commissions"),
        F.coalesce(fee, F.lit(0)).cast(SUM).alias("outcome_service_banks"),
    )


def unpivot_types(wide: DataFrame, types: Sequence[str] = REPORT2_TYPES) -> DataFrame:
    """One row per component: (year_month, currency, type, amount); zero amounts stay."""
    return wide.unpivot(["year_month", "currency"], list(types), "type", "amount").select(
        "year_month", "currency", "type", F.col("amount").cast(SUM).alias("amount")
    )


def turnover_by_type_report(base: DataFrame) -> DataFrame:
    """Report 2: five components per month and currency; the largest bank fee, no customer fee."""
    return unpivot_types(aggregate_by_type(base, "max"), REPORT2_TYPES)


def corrected_turnover_by_type(base: DataFrame) -> DataFrame:
    """Report 2 that reconciles with Report 1: bank fees summed, customer fees included."""
    return unpivot_types(aggregate_by_type(base, "sum"), ALL_TYPES)


def report_reconciliation(base: DataFrame) -> DataFrame:
    """How far Report 2's components fall short of Report 1 per month and currency."""
    agg = base.groupBy("year_month", "currency").agg(
        _sum0("income").alias("__income"),
        _sum0("outcome").alias("__outcome"),
        _sum0("income_operations").alias("__io"),
        _sum0("income_commissions").alias("__ic"),
        _sum0("outcome_operations").alias("__oo"),
        _sum0("outcome_commissions").alias("__oc"),
        F.coalesce(F.max("outcome_service_banks"), F.lit(0)).cast(SUM).alias("__osb"),
    )
    return agg.select(
        "year_month",
        "currency",
        (F.col("__income") - (F.col("__io") + F.col("__ic"))).cast(SUM).alias("income_gap"),
        (F.col("__outcome") - (F.col("__oo") + F.col("__oc") + F.col("__osb"))).cast(SUM).alias("outcome_gap"),
    )


def number_report_rows(report: DataFrame, keys: Sequence[str] = ("year_month", "currency", "type")) -> DataFrame:
    """1-based row numbers in key order.

    A report has one row per month, currency and type, a size that does not
    grow with the number of movements, so one ordered partition is fine here.
    """
    w = Window.orderBy(*[F.col(k).asc() for k in keys])
    return report.select(F.row_number().over(w).cast("bigint").alias("row_number"), *report.columns)


def missing_service_fees(base: DataFrame, providers: DataFrame) -> DataFrame:
    """Active (month, currency) pairs with no row of the company's own provider."""
    company = providers.filter(F.col("kind") == "company").select("provider_name", F.lit(True).alias("__company"))
    charged = base.join(company, "provider_name", "left").groupBy("year_month", "currency").agg(
        F.max("__company").alias("__charged")
    )
    return charged.filter(F.col("__charged").isNull()).select("year_month", "currency")


def client_turnover(ledger: DataFrame) -> DataFrame:
    """Income and outcome per client, month and currency (monthly service fees not added)."""
    s = ledger.filter(F.col("year_month").isNotNull() & F.col("currency").isNotNull())
    return s.groupBy("client", "year_month", "currency").agg(
        _sum0("income").alias("income"), _sum0("outcome").alias("outcome")
    )
