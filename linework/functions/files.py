"""Column expressions for file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, split_part, url_decode

from linework.functions.columns import ColumnOrName, as_column


def is_hidden(path: ColumnOrName) -> Column:
    """Check whether any path segment starts with an underscore or a dot."""
    return as_column(path).rlike(r"(\A|/)[_.]")


def folder_name(path: ColumnOrName, is_uri: bool = True) -> Column:
    """Return the name of a file's parent directory."""
    name = split_part(path, lit("/"), lit(-2))
    # Escape plus signs before decoding: they encode spaces in a query string, but not in a URI path.
    return url_decode(replace(name, lit("+"), lit("%2B"))) if is_uri else name
