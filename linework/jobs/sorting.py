"""Jobs whose output is globally sorted when its files are read in filename order."""

from linework.jobs.files import JobFiles
from linework.operators.numbers import parse_numbers_with_rejects
from linework.operators.ordering import sort_by_key, sort_rows
from linework.operators.sorting import (
    diff_lines,
    replicate_side_lines,
    sort_line_lengths,
    sort_lines,
)
from linework.sources.outputs import read_output
from linework.storage.scratch import temporary_table


def write_sorted_lines(files: JobFiles) -> None:
    """Write all lines in ascending UTF-8 byte order."""
    files.write(sort_lines(files.read()))


def write_sorted_lengths(files: JobFiles) -> None:
    """Write the length of every line in ascending order."""
    files.write(sort_line_lengths(files.read()))


def write_sorted_numbers(files: JobFiles, strict: bool = False) -> None:
    """Parse each line as an integer and write the values in ascending order.

    Invalid lines are quarantined unchanged, or fail the job in ``strict`` mode.
    """
    with temporary_table(parse_numbers_with_rejects(files.read(), strict)) as parsed:
        rejected = None if strict else parsed.select("line").dropna()
        files.write(sort_rows(parsed.select("number").dropna(), "number"), rejected)


def write_replicated_side_file(files: JobFiles, side_file: str) -> None:
    """Write every line of the side file once per input line, in ascending order."""
    files.write(replicate_side_lines(files.read(), files.read_side_file(side_file)))


def write_differences(files: JobFiles, other_path: str) -> bool:
    """Write ``count<TAB>other count<TAB>line`` for each line whose counts differ, sorted by line.

    Returns:
        True if both inputs contain the same lines with the same counts.
    """
    differences = diff_lines(files.read(), files.read_side_file(other_path))
    files.write(sort_by_key(differences, "line").select("n_left", "n_right", "line"))
    return read_output(files.spark, files.output).isEmpty()
