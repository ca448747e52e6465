"""Text-to-type parsing and small string rules, all as native Spark expressions.

Everything here returns a ``Column`` and stays inside whole-stage codegen:
no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money is exact: sums must not depend on row order or partitioning.
MONEY = T.DecimalType(18, 4)
# Tariff rates.
RATE = T.DecimalType(9, 6)

# Plain decimal text: optional sign, digits, optional '.' and digits,
# surrounding blanks allowed. '1,50', '1 500.00', 'nan' and '1e3' do not match.
PLAIN_DECIMAL_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"

# year-month-day hour:minute:second, one space, with or without leading zeros.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(c: Column | str) -> Column:
    """True when the text is a plain decimal number; false (never NULL) otherwise."""
    return F.coalesce(_col(c).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def parse_money(c: Column | str) -> Column:
    """Plain decimal text to DECIMAL(18,4), rounded half up; anything else is NULL."""
    c = _col(c)
    return F.when(is_plain_decimal(c), c.try_cast(MONEY))  # the cast drops blanks around the number


def parse_datetime(c: Column | str) -> Column:
    """``yyyy-M-d H:m:s`` text (leading zeros optional) to TIMESTAMP_NTZ.

    Impossible dates (``2024-02-30``), dates without a time, ``T`` separators
    and seconds of 60 or more give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(DATETIME_PATTERN), c.try_cast("timestamp_ntz"))


def normalize_decimal_comma(c: Column | str) -> Column:
    """Replace every ',' by '.', as the statement commission column needs."""
    return F.translate(_col(c), ",", ".")


def strip_account_suffix(c: Column | str, n: int = 4) -> Column:
    """Drop the last ``n`` characters (the ``_EUR`` suffix); ``n`` or fewer give ''."""
    c = _col(c)
    return F.when(F.length(c) > n, F.left(c, F.length(c) - n)).when(c.isNotNull(), F.lit(""))


def client_from_account(c: Column | str, n: int = 4) -> Column:
    """The client: the account name less its suffix, up to its first '_'."""
    return F.substring_index(strip_account_suffix(c, n), "_", 1)


def year_month(c: Column | str) -> Column:
    """Month bucket as ``yyyy-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")


def effective_rate(fee: Column | str, amount: Column | str) -> Column:
    """Fee divided by amount, both as doubles; NULL when either is NULL or the amount is 0."""
    return F.try_divide(_col(fee).cast("double"), _col(amount).cast("double"))


def _field_pattern(delimiter: str) -> str:
    # Every field is matched together with the delimiter before it (the text
    # gets one delimiter in front), so no match is empty and empty fields are
    # never skipped. A field is a quoted run (quotes doubled inside, line
    # breaks allowed, text after the closing quote kept) or any run of
    # non-delimiter characters. Possessive quantifiers keep the regex engine
    # from recursing on long fields.
    d = "\\" + delimiter if delimiter in ".^$|?*+()[]{}\\" else delimiter
    return d + '("(?:[^"]++|"")*+"[^' + d + ']*+|[^' + d + ']*+)'


COMMA_FIELDS = _field_pattern(",")
SEMICOLON_FIELDS = _field_pattern(";")

_QUOTED_HEAD = '^"((?:[^"]++|"")*+)"'
_QUOTED_TAIL = '(?s)^"(?:[^"]++|"")*+"(.*)$'


def csv_fields(text: Column | str, delimiter: Column | str) -> Column:
    """Split one CSV record into its fields, honouring double-quote quoting.

    ``delimiter`` is a column holding ``,`` or ``;`` per row (each file has
    its own). Quoted fields lose their outer quotes and ``""`` becomes ``"``.
    An empty record gives an empty array.
    """
    text, delimiter = _col(text), _col(delimiter)
    is_comma = delimiter == ","
    prefixed = F.concat(delimiter, text)
    raw = F.when(is_comma, F.regexp_extract_all(prefixed, F.lit(COMMA_FIELDS), 1)).otherwise(
        F.regexp_extract_all(prefixed, F.lit(SEMICOLON_FIELDS), 1)
    )
    plain = F.when(is_comma, F.split(text, ",")).otherwise(F.split(text, ";"))

    def unquote(x: Column) -> Column:
        quoted = x.rlike(_QUOTED_HEAD)
        inner = F.replace(F.regexp_extract(x, _QUOTED_HEAD, 1), F.lit('""'), F.lit('"'))
        return F.when(quoted, F.concat(inner, F.regexp_extract(x, _QUOTED_TAIL, 1))).otherwise(x)

    return (
        F.when(text == "", F.array().cast("array<string>"))
        .when(F.contains(text, F.lit('"')), F.transform(raw, unquote))
        .otherwise(plain)
    )
