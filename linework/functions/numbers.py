"""Strict parsing and overflow-checked sums for 64-bit integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    raise_error,
    when,
)

from linework.functions.columns import ColumnOrName, as_column

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def try_parse_long(text: ColumnOrName) -> Column:
    """Parse an optional sign and ASCII digits as a long. Return null on invalid input or overflow.

    A plain cast would also accept surrounding whitespace.
    """
    text = as_column(text)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def parse_long(text: ColumnOrName) -> Column:
    """Like :func:`try_parse_long`, but raise an error instead of returning null."""
    error_message = format_string("not a 64-bit integer: '%s'", text)
    return coalesce(try_parse_long(text), raise_error(error_message))


def integer_problem(text: ColumnOrName) -> Column:
    """Return the parse failure reason (missing, empty, malformed or overflow), or null if valid."""
    text = as_column(text)
    return (
        when(text.isNull(), "missing")
        .when(text == "", "empty")
        .when(~text.rlike(INTEGER_PATTERN), "malformed")
        .when(text.try_cast("long").isNull(), "overflow")
    )


def widen_integer(amount: ColumnOrName) -> Column:
    """Cast an integer to a decimal wide enough that partial sums cannot overflow in any order."""
    return as_column(amount).cast("decimal(28, 0)")


def checked_long(total: ColumnOrName) -> Column:
    """Cast a widened total back to a long, raising an error on overflow."""
    total = as_column(total)
    error_message = concat(lit("total beyond 64 bits: "), total.cast("string"))
    return when(
        total.isNotNull(), coalesce(total.try_cast("long"), raise_error(error_message))
    )


def exact_sum(amount: ColumnOrName) -> Column:
    """An aggregate sum that fails if, and only if, the final total is beyond 64 bits."""
    return checked_long(F.sum(widen_integer(amount)))
