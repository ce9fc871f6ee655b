"""Expressions for parsing the quoted CSV written by data loggers.

Each file has its own header on the second line. Spark's CSV reader applies one schema to all files
by position and would misalign channels, so fields are located by their index in each file's header.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear-time, even on very long free-text fields.
_SPACE = r"[ \t\r\f\x0B]*+"
_FIELD = r'[^,"\n]*+(?:"[^"\n]*+"?+[^,"\n]*+)*+'
_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_TIMESTAMP = r"(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return ~line.rlike(r"\S")


def clean_column_names(line: Column) -> Column:
    """Parse names or units from a header line, stripping quotes, padding and carriage returns."""

    def unquote(field: Column) -> Column:
        unquoted = F.regexp_replace(field, r'(?s)^\s*"(.*)"\s*\z', "$1")
        return F.regexp_replace(unquoted, r'^\s+|\s+\z|"(")', "$1")

    return F.transform(
        _extract_fields(F.replace(line, F.lit("\r")), f"({_FIELD})", 1), unquote
    )


def extract_numeric_fields(line: Column) -> Column:
    """Return each field's text if it is a decimal number, or '' otherwise."""
    return _extract_fields(
        line, f"(?:{_build_field_pattern(f'({_NUMBER})', 'quote')}|{_FIELD})", 2
    )


def normalize_lines(
    text: Column,
    time_index: Column,
    value_indices: Sequence[Column],
    missing_tokens: Sequence[str],
    num_validated: int,
) -> Column:
    """Rewrite each non-blank line as `time,value,...,junk`, selecting fields by zero-based index.

    The time is empty unless it matches YYYY-MM-DD HH:MM:SS. A value is empty unless it is a decimal
    number not in `missing_tokens`. `junk` is empty unless one of the first `num_validated` values
    is malformed, meaning neither numeric nor missing.

    A single regex per file extracts, trims and validates the fields, which is several times faster
    than splitting lines and processing each field separately.
    """

    def build_lookahead(pattern: str) -> str:
        return f"(?=(?:{_FIELD},){{%d}}+(?:{pattern})|)"

    value_groups = [f"value{i}" for i in range(len(value_indices))]
    lookaheads = [
        build_lookahead(_build_field_pattern(f"(?<time>{_TIMESTAMP})", "timeQuote"))
    ]
    escaped_tokens = [re.escape(token).replace("%", "%%") for token in missing_tokens]
    sentinels = [token for token in escaped_tokens if re.search(r"\d", token)]
    for group in value_groups:
        valid_pattern = "|".join(
            [*sentinels, f"(?<{group}>{_NUMBER})", "", *escaped_tokens]
        )
        lookaheads.append(
            build_lookahead(
                f"{_build_field_pattern(valid_pattern, f'{group}Quote')}|(?<{group}Junk>.)"
            )
        )
    line_pattern = F.format_string(
        f"(?md)^(?!{_SPACE}$){''.join(lookaheads)}.*+", time_index, *value_indices
    )
    field_refs = ",".join(f"${{{group}}}" for group in ["time", *value_groups])
    malformed_refs = "".join(
        f"${{{group}Junk}}" for group in value_groups[:num_validated]
    )
    return F.regexp_replace(text, line_pattern, f"{field_refs},{malformed_refs}")


def _build_field_pattern(content: str, quote_group: str) -> str:
    """Build a regex that matches `content` as a whole field, optionally quoted and padded."""
    return rf'{_SPACE}(?<{quote_group}>"?+){_SPACE}(?:{content}){_SPACE}\k<{quote_group}>{_SPACE}(?![^,\n])'


def _extract_fields(line: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"{pattern},"), group)
