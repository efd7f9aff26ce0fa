"""Money text such as ``$1,234.50`` or ``0.1599 ETH`` to whole numbers.

Every character other than the ASCII digits and ``.`` is deleted and the rest
is read as a decimal rounded half up to scale 0.  Signs, thousands separators,
currency markers, suffixes and exponents are therefore lost on purpose:
``-$12`` reads 12, ``$1.2B`` reads 1 and ``1.5e3`` reads 2.  No currency is
converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale of parsed amounts: whole numbers.
AMOUNT_TYPE = "decimal(38,0)"

# A digits-and-dots remainder that is a number: digits with at most one dot
# and at least one digit.
_NUMBER_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def strip_non_numeric(text: Column) -> Column:
    """Delete every character that is not an ASCII digit or a dot."""
    return F.regexp_replace(text, r"[^0-9.]", "")


def parse_amount_lenient(text: Column) -> Column:
    """Whole-number amount; text that is not a number after stripping gives null."""
    return strip_non_numeric(text).try_cast(AMOUNT_TYPE)


def money_is_unparsable(text: Column) -> Column:
    """True for non-null text that is not a number after stripping."""
    stripped = strip_non_numeric(text)
    return text.isNotNull() & ~stripped.rlike(_NUMBER_PATTERN)


def parse_amount_strict(text: Column) -> Column:
    """Whole-number amount; unparsable non-null text fails the job (ANSI cast)."""
    return strip_non_numeric(text).cast(AMOUNT_TYPE)
