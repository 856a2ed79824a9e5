"""Building blocks for the DuckDB SQL that stands beside the queries."""

# What a dot matches in a Java regular expression.
_JAVA_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def tokens(text: str = "line") -> str:
    """The list of a text's tokens."""
    return rf"regexp_extract_all({text}, '[^ \t\n\r\f]+')"


def length(text: str = "line") -> str:
    """A text's length in UTF-16 code units."""
    return rf"length(regexp_replace({text}, '[\x{{10000}}-\x{{10FFFF}}]', 'xx', 'g'))"


def integer(text: str = "line") -> str:
    """A text's value as a strict 64-bit integer, or null."""
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), TRY_CAST({text} AS BIGINT), NULL)"


def _field_pattern(name: str) -> str:
    return f"""'"{name}":"({_JAVA_DOT}*?)"'"""


def has_field(name: str) -> str:
    """Whether an event line has the field, even if it is empty."""
    return f"regexp_matches(line, {_field_pattern(name)})"


def field(name: str) -> str:
    """A field of an event line; null if it is absent or empty."""
    return f"nullif(regexp_extract(line, {_field_pattern(name)}, 1), '')"


def key(name: str = "eventId") -> str:
    """A field of an event line as a key, which is never null."""
    return f"if({has_field(name)}, regexp_extract(line, {_field_pattern(name)}, 1), 'NOMatch')"


def _strict_cast(text: str, layout: str, kind: str) -> str:
    well_formed = (
        f"regexp_full_match({text}, '{layout}') AND NOT starts_with({text}, '0000')"
    )
    return f"if({well_formed}, TRY_CAST(left({text}, 19) AS {kind}), NULL)"


def date(text: str) -> str:
    """A strictly written date, or null."""
    return _strict_cast(text, _DATE_PATTERN, "DATE")


def plain_timestamp(text: str) -> str:
    """A strictly written date and time of day, or null."""
    return _strict_cast(text, f"{_DATE_PATTERN} {_TIME_PATTERN}", "TIMESTAMP")


def non_null_lines(table: str) -> str:
    """A line table without its null lines."""
    return f"(SELECT * FROM {table} WHERE line IS NOT NULL)"


def deduplicated_lines(table: str) -> str:
    """Like :func:`readable`, with repeated rows counted once."""
    return f"(SELECT DISTINCT * FROM {table} WHERE line IS NOT NULL)"


LANDED_AT = "make_timestamp(epoch_us(landed_at))"
ARRIVAL_ORDER = "landed_at, file_id, byte_offset"

TEXT = non_null_lines("text_lines")
WORDS = f"(SELECT feed, landed_at, unnest({tokens()}) AS word FROM text_lines)"

NUMBERS = (
    f"(SELECT *, {integer()} AS number FROM number_lines WHERE number IS NOT NULL)"
)

FIELDS = "string_split(rtrim(line, '|'), '|')"
RECORDS = f"(SELECT *, {FIELDS} AS f FROM {non_null_lines('record_lines')})"
COMPLETE_RECORDS = f"(SELECT * FROM {RECORDS} WHERE len(f) IN (7, 8))"
IS_OLD_LAYOUT = "regexp_matches(f[-1], '2015-0[1-5]')"

EVENTS = non_null_lines("event_lines")
EVENT_TIME = _strict_cast(field("ts"), f"{_DATE_PATTERN}T{_TIME_PATTERN}Z", "TIMESTAMP")
EVENTS_WITH_ID = f"(SELECT *, {field('eventId')} AS event_id FROM {EVENTS} WHERE event_id IS NOT NULL)"
FIRST_DELIVERIES = f"""(
    SELECT * FROM {EVENTS_WITH_ID}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {ARRIVAL_ORDER}) = 1
)"""
