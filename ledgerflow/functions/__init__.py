"""Column expressions used by every job: parsing, CSV splitting, validation rules."""

from ledgerflow.functions.parsing import (
    MONEY,
    RATE,
    client_from_account,
    csv_fields,
    effective_rate,
    is_plain_decimal,
    normalize_decimal_comma,
    parse_datetime,
    parse_money,
    strip_account_suffix,
    year_month,
)
from ledgerflow.functions.rules import (
    validate_account_name,
    validate_amount,
    validate_client_name,
    validate_commentary,
    validate_currency,
    validate_datetime,
    validate_description,
    validate_operation_type,
    validate_provider_id,
    validate_provider_name,
    validate_transaction_id,
)

__all__ = [
    "MONEY",
    "RATE",
    "client_from_account",
    "csv_fields",
    "effective_rate",
    "is_plain_decimal",
    "normalize_decimal_comma",
    "parse_datetime",
    "parse_money",
    "strip_account_suffix",
    "year_month",
    "validate_account_name",
    "validate_amount",
    "validate_client_name",
    "validate_commentary",
    "validate_currency",
    "validate_datetime",
    "validate_description",
    "validate_operation_type",
    "validate_provider_id",
    "validate_provider_name",
    "validate_transaction_id",
]
