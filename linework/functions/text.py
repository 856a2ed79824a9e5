"""Column expressions for tokenisation, string length and regex matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    encode,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    shiftright,
    when,
)

from linework.functions.columns import ColumnOrName, as_column

# Tokens are delimited only by space, tab, LF, CR or form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
# Default key for lines that do not match the key pattern.
NO_MATCH = "NOMatch"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def tokens(text: ColumnOrName) -> Column:
    """Split text into tokens, preserving order, case, punctuation and Unicode form."""
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def has_token(text: ColumnOrName) -> Column:
    """Check whether the text contains at least one token."""
    return as_column(text).rlike(TOKEN_PATTERN)


def utf16_length(text: ColumnOrName) -> Column:
    """Return the length in UTF-16 code units, as on the JVM. Characters above U+FFFF count as 2."""
    n_bytes = octet_length(text)
    n_code_units = shiftright(octet_length(encode(text, "UTF-16BE")), 1)
    is_ascii = length(text) == n_bytes
    return when(is_ascii, n_bytes).otherwise(n_code_units).cast("long")


def first_group(text: ColumnOrName, pattern: str) -> Column:
    """Extract group 1 of the first match. No match returns null, as distinct from an empty capture."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def extract_key(text: ColumnOrName, pattern: str, default: str = NO_MATCH) -> Column:
    """Extract group 1 of the first Java regex match, or ``default`` if there is no match."""
    return coalesce(first_group(text, pattern), lit(default))


def append_suffix(text: ColumnOrName, suffix: str) -> Column:
    """Append the literal ``suffix`` to the text."""
    return concat(text, lit(suffix))


def tab_separated(*columns: ColumnOrName) -> Column:
    """Join values with tabs, without quoting or escaping. Nulls become empty fields."""
    fields = [coalesce(as_column(column).cast("string"), lit("")) for column in columns]
    return concat_ws("\t", *fields)
