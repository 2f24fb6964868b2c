"""Checkout metadata: the JSON object attached to each billing order.

The text is parsed once per row with ``try_parse_json`` (Spark's variant
type): numbers keep their exact decimal digits, invalid JSON, ``NaN`` and raw
control characters give NULL, and key lookups are case-sensitive. Each field
is then read back as text and accepted only if it is a plain decimal number,
which covers JSON numbers and quoted numbers such as ``"1.08"`` and rejects
text such as ``"19.0%"``, booleans and nested values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revspan.functions.money import RATE, TAX

# A plain decimal number, optionally signed: 1, 0.19, -2.5, .5
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A JSON number written with an exponent, such as 1e-4.
EXPONENT = r"^-?[0-9.]+[eE][+-]?[0-9]+\z"
# Only a JSON object (after optional JSON white space) counts as metadata.
OBJECT_START = r"^[ \t\r\n]*\{"


def parsed(text: Column | str) -> Column:
    """Variant of the metadata text, NULL unless it is a valid JSON object.

    The parser ignores what follows a complete value. Inside an array, with a
    marker after it, the object is followed by the marker only if nothing else
    comes between and nothing follows.
    """
    s = F.col(text) if isinstance(text, str) else text
    pair = F.try_parse_json(F.concat(F.lit("["), s, F.lit(',"end"]')))
    more = F.variant_get(pair, "$[2]", "variant").isNotNull()
    alone = (F.try_variant_get(pair, "$[1]", "string") == "end") & ~more
    return F.when(s.rlike(OBJECT_START) & alone, F.variant_get(pair, "$[0]", "variant"))


def is_valid(variant: Column) -> Column:
    """True when the metadata parsed as a JSON object."""
    return variant.isNotNull()


def _field_text(variant: Column, key: str) -> Column:
    return F.try_variant_get(variant, f"$.{key}", "string")


def string_field(variant: Column, key: str) -> Column:
    """A field as written when it is a JSON string, else NULL."""
    value = F.variant_get(variant, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", _field_text(variant, key))


def decimal_field(variant: Column, key: str, dtype: str) -> Column:
    """A field as a decimal when it is a number or a quoted plain number, else NULL."""
    text = _field_text(variant, key)
    quoted = F.schema_of_variant(F.variant_get(variant, f"$.{key}", "variant")) == "STRING"
    number = text.rlike(PLAIN_DECIMAL) | (~quoted & text.rlike(EXPONENT))
    return F.when(number, text.try_cast(dtype))


def currency(variant: Column) -> Column:
    return string_field(variant, "currency")


def exchange_rate(variant: Column) -> Column:
    """Local currency units per euro; NULL when absent or unusable."""
    return decimal_field(variant, "exchange_rate", RATE)


def tax_value(variant: Column) -> Column:
    """Tax as a fraction when a usable value is given, else NULL."""
    return decimal_field(variant, "tax_percentage", TAX)


def tax_rate(variant: Column) -> Column:
    """Tax as a fraction; 0 when absent, null or not a number."""
    return F.coalesce(tax_value(variant), F.lit(0).cast(TAX))
