"""Field extraction for pipe-delimited records. The format has no quoting; values are not trimmed."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    rtrim,
    split,
    substring_index,
    when,
)

from linework.functions.columns import ColumnOrName, as_column

# Field delimiter and null marker used in record files.
DELIMITER = "|"
NULL_MARKER = r"\N"


def _without_trailing_delimiters(line: ColumnOrName) -> Column:
    # rtrim scans the whole line, so skip it for the many lines with no trailing delimiter.
    line = as_column(line)
    return when(line.endswith(DELIMITER), rtrim(line, lit(DELIMITER))).otherwise(line)


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into fields, dropping trailing empty ones. An empty line yields one empty field."""
    return split(_without_trailing_delimiters(line), re.escape(DELIMITER))


def last_field(line: ColumnOrName) -> Column:
    """Return the last element of :func:`split_fields` without splitting the line."""
    return substring_index(_without_trailing_delimiters(line), DELIMITER, -1)


def last_field_matches(line: ColumnOrName, pattern: str) -> Column:
    """Check whether the last field contains a match for ``pattern``, ignoring other fields."""
    return last_field(line).rlike(pattern)


def field(number: int, fields: ColumnOrName = "fields") -> Column:
    """Return the field at a 1-based index, or an empty string if the index is past the end."""
    if number < 1:
        raise ValueError(f"fields are numbered from 1, not {number}")
    return coalesce(get(fields, number - 1), lit(""))


def field_value(number: int, fields: ColumnOrName = "fields") -> Column:
    """Like :func:`field`, but return null if the field is empty or equals the null marker."""
    value = field(number, fields)
    return when(~value.isin("", NULL_MARKER), value)
