"""Jobs that process key-value files written by earlier runs."""

from collections.abc import Sequence

from linework.jobs.files import JobFiles
from linework.operators.counters import (
    find_malformed_counters,
    parse_counters,
    sum_by_key,
)
from linework.operators.ordering import sort_by_key


def write_wanted_counters(
    files: JobFiles, keys: Sequence[str], strict: bool = False
) -> None:
    """Write ``key<TAB>value`` for each line whose key is in ``keys``, without aggregating.

    Matching lines without an integer value go to the rejected output unchanged, or fail the job
    if ``strict`` is set.
    """
    lines = files.read().select("line")
    rejected_df = None if strict else find_malformed_counters(lines, keys)
    files.write(parse_counters(lines, keys, strict), rejected_df)


def write_counter_totals(files: JobFiles) -> None:
    """Write ``key<TAB>total`` sorted by key. Lines without an integer value are skipped."""
    files.write(sort_by_key(sum_by_key(parse_counters(files.read())), "key"))
