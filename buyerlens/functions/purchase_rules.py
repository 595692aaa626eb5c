"""Typing and validation rules for purchase lines that arrive as text.

A landed purchase CSV line carries the eight purchase fields as text.  These
expressions parse each field into its declared type and name every rule the
line breaks.  An empty field means no value and breaks no rule.

Rules (reason names in quotes):

* 'invoice_number_too_long', 'stock_code_too_long', 'detail_too_long',
  'country_too_long': more than 10, 20, 1000 or 20 characters.
* 'bad_quantity', 'bad_customer_id': not an optionally signed integer within
  the INT range ('12.5', 'twelve' and '12345.0' all fail).
* 'bad_invoice_date': not ``M/d/yyyy H:mm`` (one or two digit month, day and
  hour, four-digit year) or not a real date and time.
* 'bad_unit_price': not a decimal number, or too large for DECIMAL(8,3) after
  rounding half up to three decimals ('1.2345' gives 1.235).

All rules are built-in SQL expressions, so validation runs inside generated
code on the executors with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from buyerlens.schemas import VARCHAR_LIMITS

INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"
DATE_FORMAT = "M/d/yyyy H:mm"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
PRICE_LIMIT = 100000  # exclusive bound of |price| for DECIMAL(8,3)

REASONS = (
    "bad_customer_id",
    "bad_invoice_date",
    "bad_quantity",
    "bad_unit_price",
    "country_too_long",
    "detail_too_long",
    "invoice_number_too_long",
    "stock_code_too_long",
)


def field(name: str) -> Column:
    """The raw field, with an empty string read as null."""
    c = F.col(name)
    return F.when(c != "", c)


def parse_int(name: str) -> Column:
    """The field as INT, or null when empty or not a valid integer."""
    s = field(name)
    d = s.try_cast("decimal(38,0)")
    ok = s.rlike(INT_PATTERN) & d.between(INT_MIN, INT_MAX)
    return F.when(ok, d.cast("int"))


def parse_timestamp(name: str) -> Column:
    """The field as TIMESTAMP_NTZ from ``M/d/yyyy H:mm``, or null when invalid."""
    s = field(name)
    valid = s.rlike(DATE_PATTERN) & F.try_to_timestamp(s, F.lit(DATE_FORMAT)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(s, F.lit(DATE_FORMAT)))


def parse_price(name: str) -> Column:
    """The field rounded half up to DECIMAL(8,3), or null when invalid or too large."""
    s = field(name)
    # Half up at three decimals depends on no digit after the fourth, so the rest is cut, not rounded.
    rounded = F.round(F.regexp_replace(s, r"(\.[0-9]{4})[0-9]+\z", "$1").try_cast("decimal(38,18)"), 3)
    ok = s.rlike(DECIMAL_PATTERN) & (F.abs(rounded) < PRICE_LIMIT)
    return F.when(ok, rounded.cast("decimal(8,3)"))


def typed_fields() -> dict[str, Column]:
    """The eight purchase columns parsed from their text fields."""
    return {
        "invoice_number": field("invoice_number"),
        "stock_code": field("stock_code"),
        "detail": field("detail"),
        "quantity": parse_int("quantity"),
        "invoice_date": parse_timestamp("invoice_date"),
        "unit_price": parse_price("unit_price"),
        "customer_id": parse_int("customer_id"),
        "country": field("country"),
    }


def failure_reasons() -> Column:
    """Sorted array of the names of every rule the line breaks (empty when valid)."""
    return reasons_from(typed_fields())


def reasons_from(typed: dict[str, Column]) -> Column:
    """The failed rule names, given the raw fields and their parsed values.

    ``typed`` maps each parsed column to an expression; passing column
    references to already computed values keeps every field parsed once.
    """
    broken = {f"{c}_too_long": F.length(field(c)) > limit for c, limit in VARCHAR_LIMITS.items()}
    for c in ("quantity", "customer_id", "invoice_date", "unit_price"):
        broken[f"bad_{c}"] = field(c).isNotNull() & typed[c].isNull()
    # Concatenating one- or zero-element arrays in name order keeps the
    # expression inside generated code (no lambda functions) and sorted.
    none = F.array().cast("array<string>")
    return F.concat(*[F.when(broken[name], F.array(F.lit(name))).otherwise(none) for name in REASONS])
