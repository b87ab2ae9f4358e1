"""Strict field parsing for delimited text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.functions.numeric import finite_or_null

# Spark's cast also accepts whitespace, 'NaN', 'inf', hexadecimals and suffixes such as '4d'. For strings that
# do not match this pattern, it accepts exactly the decimals with optional sign, point and exponent.
_NOT_DECIMAL = "[^0-9+.eE-]"

# Matches one field and its trailing comma. Possessive quantifiers keep matching linear on lines of any length.
_QUOTED_OR_BARE_FIELD = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


def strip_end(line: Column, characters: str = " \r") -> Column:
    """Strip trailing characters, by default spaces and carriage returns."""
    return F.rtrim(line, F.lit(characters))


def strip_byte_order_mark(line: Column) -> Column:
    """Strip the byte order mark (BOM) that some editors write at the start of a file."""
    return F.regexp_replace(line, "\\A\ufeff", "")


def split_fields(line: Column, separator: str) -> Column:
    """Split at every separator, keeping empty fields."""
    return F.split(
        line,
        (
            f"\\Q{separator}\\E"
            if len(separator) > 1 or separator.isalnum()
            else f"\\{separator}"
        ),
    )


def to_number(text: Column) -> Column:
    """Parse a finite ASCII decimal such as '+0.25', '.5', '1.' or '1e-2'. Return null for anything else."""
    return F.when(~text.rlike(_NOT_DECIMAL), finite_or_null(text.try_cast("double")))


def to_numbers(fields: Column) -> Column:
    """Parse an array of strings as doubles. The result is all finite only if every string is a finite ASCII decimal."""
    return F.when(
        ~F.array_join(fields, "").rlike(_NOT_DECIMAL), fields.try_cast("array<double>")
    )


def is_integer(text: Column) -> Column:
    """Check whether a string is an optionally signed integer of up to 18 digits, which always fits in 64 bits."""
    return text.rlike(r"\A[+-]?[0-9]{1,18}\z")


def split_quoted(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes. Return null if a quote is misplaced or unclosed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_QUOTED_OR_BARE_FIELD), 1
    )
    return F.when(F.length(F.array_join(fields, ",")) == F.length(line), fields)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes in a field from :func:`split_quoted`."""
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)
