"""Test the output files of the log compaction and multiline record merging jobs."""

import gzip

from pyspark.sql.functions import lit

from linework.cli import main
from linework.jobs import compaction
from tests.support import make_lines_df, collect_tuples, write_files, read_output_lines


def test_compaction_writes_ordered_gzip_files_near_target_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "_FILES_PER_VOLUME", 4)
    lines = [
        f'"{number}" é' + "x" * (number % 7 + 300 * (number == 50))
        for number in range(120)
    ]
    lines_df = make_lines_df(spark, lines)
    null_feed_df = make_lines_df(spark, ["unknown sender"], feed=None).withColumn(
        "file_id", lit(2)
    )
    table_path = str(tmp_path / "table")
    output_dir = tmp_path / "out"
    lines_df.union(lines_df).union(null_feed_df).repartition(3).write.parquet(
        table_path
    )
    write_files(output_dir, {"feed=old/part-0": "left by a stopped run"})
    assert (
        main(
            ["compact-logs", "--target-bytes", "100", table_path, str(output_dir)],
            spark,
        )
        == 0
    )

    assert len(list(output_dir.glob("feed=*"))) == 2
    part_paths = sorted(output_dir.glob("feed=feed/landed_day=2016-06-01/*/part-*.gz"))
    files = [
        gzip.decompress(path.read_bytes()).splitlines(keepends=True)
        for path in part_paths
    ]
    assert [line.decode() for file in files for line in file] == [
        f"{line}\n" for line in lines
    ]
    assert all(0 < sum(map(len, file)) <= 100 + max(map(len, file)) for file in files)
    assert 4 < len(files) <= 1 + sum(len(line) for file in files for line in file) / 100

    compacted_df = (
        compaction.read_compacted(spark, str(output_dir))
        .filter("feed = 'feed'")
        .orderBy("line_no")
    )
    part_numbers = [number for number, file in enumerate(files, 1) for _ in file]
    assert collect_tuples(compacted_df.select("line_no", "part_no", "line")) == [
        *zip(range(1, 121), part_numbers, lines)
    ]


def test_merges_multiline_records_with_custom_separator(spark, tmp_path):
    table_path = str(tmp_path / "table")
    output_dir = tmp_path / "out"
    lines = ["--", 'a "1"', None, "", " b--", "==", "----", "c", "--", "c"]
    make_lines_df(spark, lines).write.parquet(table_path)
    options = ["--separator=-+|==", "--joiner", "|"]
    assert main(["fold-records", *options, table_path, str(output_dir)], spark) == 0
    assert sorted(read_output_lines(output_dir)) == ['a "1"|| b--', "c", "c"]
    assert (
        main(["fold-records", "--joiner", "\n", table_path, str(output_dir)], spark)
        == 1
    )
