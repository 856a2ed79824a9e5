"""Auditing of raw input files, to detect problems before they cause a job to fail."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from linework.functions.files import is_hidden
from linework.sources.contents import content_stats


def audit_files(files: DataFrame) -> DataFrame:
    """Report each archived file's ``status``, encoding and line endings.

    The status is damaged, hidden, empty or ok. Statistics describe the decompressed content and are
    null for a damaged file. ``n_lf`` and ``n_cr`` exclude bytes that are part of a CRLF.
    """
    status = (
        when(isnull("facts.n_bytes"), "damaged")
        .when(is_hidden("file_path"), "hidden")
        .when(col("facts.n_bytes") == 0, "empty")
        .otherwise("ok")
    )
    file_stats = files.select(
        "file_path", content_stats("file_path", "file_bytes").alias("facts")
    )
    return file_stats.select("file_path", status.alias("status"), "facts.*")
