"""Text helpers for export lines and booking references."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    overlay,
    regexp_extract_all,
    replace,
    transform,
    translate,
    trim,
    when,
)

# A CSV field is quoted (with inner quotes doubled), unquoted or empty. Possessive quantifiers prevent
# backtracking, so matching runs in linear time and cannot overflow the stack on long lines.
_CSV_FIELD = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'


def is_blank(line: Column) -> Column:
    """Check whether a line is null, empty or only spaces."""
    return line.isNull() | (trim(line) == "")


def parse_csv_fields(line: Column, num_fields: int) -> Column:
    """Parse a CSV record into an array of unquoted fields, with empty fields as null.

    Returns null unless the record has exactly `num_fields` well-formed fields.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return (
            when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    is_well_formed = line.rlike(
        rf"\A(?:(?:{_CSV_FIELD}),){{{num_fields - 1}}}(?:{_CSV_FIELD})\z"
    )
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD}),"), 1)
    return when(is_well_formed, transform(fields, unquote))


def normalize_reference(reference: Column | str) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters, leaving other characters unchanged."""
    return translate(trim(reference), string.ascii_lowercase, string.ascii_uppercase)


def remove_char_at(text: Column, position: Column) -> Column:
    """Remove the character at the 1-based `position`."""
    return overlay(text, lit(""), position, lit(1))
