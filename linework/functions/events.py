"""Field extraction for JSON-like event lines.

Event logs contain prefixed, truncated and otherwise malformed lines whose fields are still needed,
so fields are extracted by regex instead of JSON parsing. A space after the colon or an unquoted
value does not match, and values are not unescaped.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, when

from linework.functions.columns import ColumnOrName, as_column
from linework.functions.text import extract_key

# Captures the event id in group 1.
EVENT_ID_PATTERN = '"eventId":"(.*?)"'


def field_pattern(name: str) -> str:
    """Build a regex that captures the field's quoted value in group 1."""
    return f'"{re.escape(name)}":"(.*?)"'


def event_field(line: ColumnOrName, name: str) -> Column:
    """Extract the field's first value from the line, or null if it is missing or empty."""
    return nullif(regexp_extract(line, field_pattern(name), 1), lit(""))


def event_id(line: ColumnOrName) -> Column:
    """Extract the event id, or null if the line has no valid id."""
    return event_field(line, "eventId")


def event_key(line: ColumnOrName) -> Column:
    """Return a non-null key: the event id, even if empty, or ``NO_MATCH`` if none is found."""
    return extract_key(line, EVENT_ID_PATTERN)


def invalid_id_reason(line: ColumnOrName) -> Column:
    """Classify a line without a valid id as empty_id, malformed_id or no_id."""
    line = as_column(line)
    return (
        when(line.rlike(EVENT_ID_PATTERN), "empty_id")
        .when(line.contains('"eventId"'), "malformed_id")
        .otherwise("no_id")
    )
