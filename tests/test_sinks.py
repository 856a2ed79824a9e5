"""Tests for the file contents and directory layout written by sinks."""

import pytest
from pyspark.sql.functions import col, desc, raise_error

from linework.session import session_settings
from linework.sinks import text
from linework.sinks.text import write_copies, write_lines, write_partitioned_lines
from linework.sources.outputs import (
    read_numbered_output,
    read_output,
    read_partitioned_output,
)
from linework.storage.paths import validate_output_path
from tests.odd_tables import BOM, FEEDS
from tests.support import (
    list_data_files,
    get_physical_plan,
    collect_tuples,
    values,
    write_files,
    read_output_lines,
)


def make_descending_df(spark, n_rows=300):
    return spark.range(0, n_rows, numPartitions=4).orderBy(desc("id"))


def test_values_are_written_without_quoting(spark, tmp_path):
    rows = [("k", '{"a":"b\\"}'), ("", "x"), (None, "")]
    write_lines(spark.createDataFrame(rows, "k string, v string"), str(tmp_path))
    assert read_output_lines(tmp_path) == ['k\t{"a":"b\\"}', "\tx", "\t"]


@pytest.mark.parametrize("single_file", [False, True])
def test_sort_order_is_preserved_across_part_files(
    spark, as_if_large, tmp_path, single_file
):
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        write_lines(make_descending_df(spark), str(tmp_path), single_file)
    assert read_output_lines(tmp_path) == [
        str(number) for number in reversed(range(300))
    ]
    assert len(list_data_files(tmp_path)) == (1 if single_file else 3)


@pytest.mark.parametrize("single_file", [False, True])
def test_each_copy_contains_all_lines_in_order(
    spark, as_if_large, tmp_path, single_file
):
    write_copies(
        make_descending_df(spark), str(tmp_path), ["main", "b", "a"], single_file
    )
    for name in ("main", "a", "b"):
        copy_dir = tmp_path / f"output_name={name}"
        assert read_output_lines(copy_dir) == [
            str(number) for number in reversed(range(300))
        ]
        assert len(list_data_files(copy_dir)) == (1 if single_file else 3)


def test_single_file_write_coalesces_without_sort_or_shuffle(
    spark, tmp_path, monkeypatch
):
    plans, original_writer = [], text.replacing_writer
    monkeypatch.setattr(
        text,
        "replacing_writer",
        lambda df: plans.append(get_physical_plan(df)) or original_writer(df),
    )
    write_lines(make_descending_df(spark), str(tmp_path), single_file=True)
    (plan,) = plans
    assert "Coalesce 1" in plan and "Sort" not in plan and "Exchange" not in plan


def test_write_copies_rejects_duplicate_names(spark, tmp_path):
    with pytest.raises(ValueError, match="distinct"):
        write_copies(spark.range(1), str(tmp_path), ["main", "main"])


def test_lines_are_numbered_across_files_and_splits(spark, as_if_large, tmp_path):
    write_lines(make_descending_df(spark, 30_000), str(tmp_path))
    numbered_lines = sorted(collect_tuples(read_numbered_output(spark, str(tmp_path))))
    assert numbered_lines == list(enumerate(read_output_lines(tmp_path), start=1))


@pytest.mark.parametrize(("least", "n_files"), [(50, 2), (100, 0)])
def test_output_has_no_empty_data_files(spark, tmp_path, least, n_files):
    write_lines(
        spark.range(0, 100, numPartitions=4).filter(col("id") >= least), str(tmp_path)
    )
    assert len(list_data_files(tmp_path)) == n_files
    assert read_output(spark, str(tmp_path)).count() == 100 - least


def test_partitioned_write_creates_one_directory_per_value(spark, tmp_path):
    rows = [(feed, str(number)) for number, feed in enumerate(FEEDS)]
    write_partitioned_lines(
        spark.createDataFrame(rows, "feed string, line string"), str(tmp_path), "feed"
    )
    assert len(list(tmp_path.glob("feed=*"))) == len(FEEDS)
    assert set(
        collect_tuples(
            read_partitioned_output(spark, str(tmp_path), "feed").drop("file_name")
        )
    ) == set(rows)


@pytest.mark.parametrize("single_file", [False, True])
def test_lines_with_leading_bom_round_trip(spark, tmp_path, single_file):
    lines = [f"{BOM}{number}" for number in range(20)]
    write_lines(
        spark.createDataFrame(zip(lines), "line string"), str(tmp_path), single_file
    )
    assert sorted(values(read_output(spark, str(tmp_path)))) == sorted(lines)


def test_overwrite_removes_files_from_previous_and_failed_runs(spark, tmp_path):
    stale_files = {
        "part-77777": "old",
        "_temporary/0/part-0": "half",
        "feed=old/part-0": "old",
    }
    write_files(tmp_path, stale_files)
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        write_partitioned_lines(
            spark.sql("SELECT 'new' AS feed, 'x' AS line"), str(tmp_path), "feed"
        )
    assert {path.name for path in tmp_path.glob("[!.]*")} == {"feed=new", "_SUCCESS"}


def test_output_is_incomplete_until_rejected_lines_are_written(spark, tmp_path):
    failing_df = spark.range(1).select(raise_error("stopped"))
    with pytest.raises(Exception, match="stopped"):
        write_lines(spark.range(3), str(tmp_path), rejected=failing_df)
    assert read_output_lines(tmp_path) == ["0", "1", "2"]
    with pytest.raises(FileNotFoundError):
        read_output(spark, str(tmp_path))


def test_output_path_is_not_treated_as_glob(spark, tmp_path):
    write_files(tmp_path, {"out1/part-00000-empty": ""})
    write_lines(spark.range(1), str(tmp_path / "out[1]"))
    assert values(read_output(spark, str(tmp_path / "out[1]"))) == ["0"]
    assert (tmp_path / "out1" / "part-00000-empty").exists()


@pytest.mark.parametrize(
    ("output", "source"),
    [
        ("in", "in"),
        ("in/", "other/../in"),
        ("in", "in/a/x.txt"),
        ("", "in/a"),
        ("in/a", "in/*/x.txt"),
        ("in/a", "{in,other}/[a-c]"),
        ("link", "in/a"),
        ("in", "link/*"),
    ],
)
def test_rejects_output_path_that_equals_or_contains_input(
    spark, tmp_path, output, source
):
    write_files(tmp_path, {"in/a/x.txt": "x"})
    (tmp_path / "link").symlink_to(tmp_path / "in")
    with pytest.raises(ValueError, match="overlaps"):
        validate_output_path(
            spark, f"file://{tmp_path}/{output}", [f"{tmp_path}/{source}"]
        )


def test_allows_sibling_or_child_output_of_non_recursive_input(spark, tmp_path):
    validate_output_path(
        spark, f"{tmp_path}/in2", [f"{tmp_path}/in", f"{tmp_path}/in22/*"]
    )
    validate_output_path(
        spark, f"{tmp_path}/in/out", [f"{tmp_path}/in", f"{tmp_path}/in/*.txt"]
    )
    with pytest.raises(ValueError, match="overlaps"):
        validate_output_path(
            spark, f"{tmp_path}/in/out", [f"{tmp_path}/in"], recursive=True
        )


@pytest.mark.parametrize("output", [".", ".."])
def test_rejects_working_directory_as_output(spark, output):
    with pytest.raises(ValueError, match="working folder"):
        validate_output_path(spark, output, [])


def test_rejects_existing_file_as_output(spark, tmp_path):
    write_files(tmp_path, {"a.txt": "a", "b.txt": "b"})
    with pytest.raises(ValueError, match="is a file"):
        validate_output_path(spark, f"{tmp_path}/b.txt", [f"{tmp_path}/a.txt"])
