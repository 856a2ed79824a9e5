"""Queries that search and edit free text."""

from pyspark.sql import DataFrame, SparkSession

from linework.jobs.editing import write_edited_lines
from linework.operators.editing import CLEANUP_EDITS
from linework.operators.search import count_phrases, rank_matches
from linework.plans import sql
from linework.plans.inputs import read_non_null_lines, read_side_file, create_table_job
from linework.sources.outputs import read_output, split_columns

_MESSAGE_CODE = "(ERR|WARN)-[0-9]+"


def grep_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the error and warning codes in the text by frequency."""
    return rank_matches(
        read_non_null_lines(spark, data_dir, "text_lines"), _MESSAGE_CODE
    )


MATCH_COUNTS_SQL = f"""
SELECT match_text, count(*) AS n, count(DISTINCT row_no) AS n_lines,
       row_number() OVER (ORDER BY count(*) DESC, match_text) AS place
FROM (
    SELECT row_no, unnest(regexp_extract_all(line, '{_MESSAGE_CODE}')) AS match_text
    FROM (SELECT row_number() OVER () AS row_no, line FROM text_lines)
)
GROUP BY match_text
"""


def grep_side_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and files that contain each phrase from the side file."""
    phrases_df = read_side_file(spark, data_dir, "phrases.txt")
    return count_phrases(read_non_null_lines(spark, data_dir, "text_lines"), phrases_df)


PHRASE_COUNTS_SQL = """
SELECT phrase, count(file_id) AS n_lines, count(DISTINCT file_id) AS n_files
FROM (SELECT DISTINCT line AS phrase FROM side_lines WHERE file_name = 'phrases.txt' AND line <> '')
LEFT JOIN text_lines ON contains(line, phrase)
GROUP BY phrase
"""


def sed_edit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the text with ISO dates and no trailing whitespace or empty lines."""
    files = create_table_job(spark, data_dir, "text_lines")
    write_edited_lines(files, CLEANUP_EDITS, with_origin=True)
    output_df = read_output(spark, files.output)
    parsed_df = split_columns(
        output_df, file_id="long", byte_offset="long", changed="boolean", line="string"
    )
    return parsed_df.select("file_id", "byte_offset", "line", "changed")


# Without lookaround, a match consumes the character after its date, so a second pass is needed
# for dates that directly follow another.
_ISO_DATES = (
    r"""'(^|[^0-9])([0-9]{2})/([0-9]{2})/([0-9]{4})($|[^0-9])', '\1\4-\3-\2\5', 'g'"""
)
CLEANED_LINES_SQL = f"""
SELECT file_id, byte_offset, edited AS line, edited <> original AS changed
FROM (
    SELECT file_id, byte_offset, line AS original,
           rtrim(regexp_replace(regexp_replace(line, {_ISO_DATES}), {_ISO_DATES}), ' ' || chr(9))
               AS edited
    FROM {sql.TEXT}
)
WHERE edited <> ''
"""
