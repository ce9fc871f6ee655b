"""Strict JSON parsing for lossless round trips.

Spark's built-in parser ignores anything after the first value and converts long numbers or those in
scientific notation to doubles. It preserves decimals of up to 38 digits exactly and serialises them
in a canonical form.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"(-?)(0|[1-9]\d*+)(?:\.(\d++))?+(?:[eE]([+-]?+\d++))?+"
_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"|[-\d][-+.\deE]*+|[^-"\d]++|.'
_MAX_DIGITS = 38


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one valid JSON value."""
    # A text cannot feasibly contain its own checksum, so reaching it proves all input was parsed.
    sentinel = F.md5(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    return F.coalesce(
        F.try_variant_get(wrapped, "$[1]", "string") == sentinel, F.lit(False)
    )


def parse_exact_variant(text: Column) -> Column:
    """Parse text as a variant, returning null if it fails `is_json` or a number exceeds 38 digits."""

    def normalize_token(token: Column) -> Column:
        return F.when(
            token.rlike(rf"^{_NUMBER}\z"), _normalize_number(token)
        ).otherwise(token)

    tokens = F.transform(F.regexp_extract_all(text, F.lit(_TOKEN), 0), normalize_token)
    may_lose_precision = text.rlike(rf"\d[eE]|[\d.]{{{_MAX_DIGITS + 1}}}")
    normalized = F.when(
        may_lose_precision, F.array_join(tokens, "", null_replacement="?")
    ).otherwise(text)
    return F.when(is_json(text), F.try_parse_json(normalized))


def _normalize_number(token: Column) -> Column:
    """Return a plain decimal without redundant zeros, or null if it exceeds `_MAX_DIGITS` digits."""
    sign, integer, fraction, exponent = (
        F.regexp_extract(token, _NUMBER, n) for n in (1, 2, 3, 4)
    )
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("smallint"))
    padding = F.repeat(F.lit("0"), F.abs(shift))
    digits = F.concat(padding, integer, fraction, padding)
    decimal_pos = F.length(integer) + F.abs(shift) + shift
    int_digits = F.ltrim(F.left(digits, decimal_pos), F.lit("0"))
    frac_digits = F.rtrim(F.substr(digits, decimal_pos + 1), F.lit("0"))
    int_part = F.coalesce(F.nullif(int_digits, F.lit("")), F.lit("0"))
    frac_part = F.nullif(frac_digits, F.lit(""))
    fits_precision = F.length(int_digits) + F.length(frac_digits) <= _MAX_DIGITS
    return F.when(fits_precision, F.concat(sign, F.concat_ws(".", int_part, frac_part)))
