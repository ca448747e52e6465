"""Field validation rules as column predicates.

Each rule looks at the raw text of one field and returns a boolean column that
is never NULL: true means the value is acceptable. The rules run over whole
tables before typing, so a bad value is reported and then cast to NULL instead
of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import is_plain_decimal, parse_datetime


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _non_empty(c: Column | str) -> Column:
    return F.coalesce(F.length(_col(c)) > 0, F.lit(False))


def validate_account_name(c: Column | str) -> Column:
    """Non-empty text; blanks count as content."""
    return _non_empty(c)


def validate_transaction_id(c: Column | str) -> Column:
    """Non-empty text; all-digit ids pass and uniqueness is not checked here."""
    return _non_empty(c)


def validate_datetime(c: Column | str) -> Column:
    """``yyyy-M-d H:m:s`` with a real calendar date; NULL fails."""
    return parse_datetime(c).isNotNull()


def validate_provider_name(c: Column | str) -> Column:
    """Any text passes."""
    return _col(c).isNotNull()


def validate_client_name(c: Column | str) -> Column:
    """Any text passes, the empty name included."""
    return _col(c).isNotNull()


def validate_description(c: Column | str) -> Column:
    """Any text passes, the empty text included."""
    return _col(c).isNotNull()


def validate_commentary(c: Column | str) -> Column:
    """Any text passes; a missing commentary fails."""
    return _col(c).isNotNull()


def validate_currency(c: Column | str, known: Column) -> Column:
    """The code is a known currency code, compared exactly.

    ``known`` is a boolean column telling whether the code was found in the
    currency code table (the caller joins that table in).
    """
    return F.coalesce(_col(c).isNotNull() & known, F.lit(False))


def validate_amount(c: Column | str, nullable: bool = False) -> Column:
    """Plain decimal text. With ``nullable`` a missing value passes."""
    c = _col(c)
    ok = is_plain_decimal(c)
    return (c.isNull() | ok) if nullable else ok


def validate_provider_id(c: Column | str) -> Column:
    """Plain decimal text; a missing id passes."""
    return validate_amount(c, nullable=True)


def validate_operation_type(c: Column | str) -> Column:
    """Exactly ``income`` or ``outcome``."""
    return F.coalesce(_col(c).isin("income", "outcome"), F.lit(False))
