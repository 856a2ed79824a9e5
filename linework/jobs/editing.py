"""Jobs that edit lines or merge multiline records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linework.jobs.files import JobFiles
from linework.operators.editing import Edit, apply_edits
from linework.operators.folding import BLANK_LINE, merge_multiline_records
from linework.operators.ordering import sort_rows


def write_edited_lines(
    files: JobFiles, edits: Sequence[Edit], with_origin: bool = False
) -> None:
    """Apply the edits and write the lines ordered by source file and original position.

    Args:
        with_origin: Prefix each line with its source file, position and ``changed`` flag.
    """
    lines, (_, file_col, position_col) = files.read_with_arrival()
    # Sort first so the edits are not also evaluated during the sort's sampling pass.
    edited_df = apply_edits(sort_rows(lines, file_col, position_col), edits)
    files.write(
        edited_df.select(
            *([file_col, position_col, "changed"] if with_origin else []), "line"
        )
    )


def write_folded_records(
    files: JobFiles, separator: str = BLANK_LINE, joiner: str = " "
) -> DataFrame:
    """Write each record in a line table as one line, and return the records with source metadata.

    Args:
        separator: Regex that must fully match a record separator line.
        joiner: String used to join the lines of a record.
    """
    if "\n" in joiner or "\r" in joiner:
        raise ValueError("lines that are joined by a line ending are not one line")
    records = merge_multiline_records(files.read_table(), separator, joiner)
    files.write(records.select("record_text"))
    return records
