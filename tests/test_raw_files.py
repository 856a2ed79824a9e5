"""Test raw file reads from disk and archive tables against a pure Python reference."""

import fnmatch
import gzip
import re
import time
import timeit
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import PurePath
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linework.jobs import JobFiles
from linework.jobs.ingest import write_line_table
from linework.plans import raw_files
from linework.sources.archive import ARCHIVE_SCHEMA, read_archived_lines
from linework.sources.contents import (
    CHUNK_BYTES,
    iter_content_chunks,
    iter_lines_with_offsets,
)
from linework.sources.text import (
    read_lines,
    read_lines_with_metadata,
    read_lines_with_embedded_metadata,
)
from tests.odd_tables import RAW_FILES
from tests.support import (
    JUNE_1,
    get_data_dir,
    get_physical_plan,
    collect_tuples,
    values,
    write_files,
)


def is_hidden(path):
    return any(name[0] in "_." for name in path.split("/"))


def decompress_content(path, file_bytes):
    if not path.endswith(".gz"):
        return file_bytes
    content = b""
    while True:
        decompressor = zlib.decompressobj(31)
        try:
            content += decompressor.decompress(file_bytes)
        except zlib.error:
            return None
        if not decompressor.eof or not (file_bytes := decompressor.unused_data):
            return content if decompressor.eof else None


def decode_lines(path, file_bytes):
    content = decompress_content(path, file_bytes).removeprefix(b"\xef\xbb\xbf")
    return [line.decode(errors="replace") for line in content.splitlines()]


def count_expected_lines(files, count_reads=lambda path: 1):
    return Counter(
        (path, line)
        for path, file_bytes in files.items()
        if not is_hidden(path)
        for line in decode_lines(path, file_bytes)
        for _ in range(count_reads(path))
    )


def make_glob_match_counter(*globs):
    def matches(segments, glob):
        patterns = glob.split("/")
        return len(segments) == len(patterns) and all(
            map(fnmatch.fnmatchcase, segments, patterns)
        )

    def count_matches(path):
        segments = path.split("/")
        return sum(
            matches(segments, glob) or matches(segments[:-1], glob) for glob in globs
        )

    return count_matches


@pytest.fixture(params=["odd", "shared"])
def archive(request, odd_data):
    data_dir = odd_data if request.param == "odd" else get_data_dir("sf0.01")
    table = pq.read_table(f"{data_dir}/raw_files.parquet").to_pydict()
    return data_dir, dict(zip(table["file_path"], table["file_bytes"]))


def test_text_scan_reads_all_visible_files(spark, archive):
    data_dir, files = archive
    assert Counter(
        collect_tuples(raw_files.text_scan(spark, data_dir))
    ) == count_expected_lines(files)


def test_file_is_read_once_per_matching_path(spark, archive):
    data_dir, files = archive
    expected = count_expected_lines(
        files, make_glob_match_counter("in/*/*", "in/notes", "in/*/*.gz")
    )
    assert Counter(collect_tuples(raw_files.union_inputs(spark, data_dir))) == expected


def test_word_count_covers_all_visible_files(spark, archive):
    data_dir, files = archive
    lines = count_expected_lines(files).elements()
    expected = Counter(
        word for _, line in lines for word in re.findall("[^ \t\f]+", line)
    )
    actual = collect_tuples(raw_files.raw_files_word_count_job(spark, data_dir))
    assert sorted(actual) == sorted(expected.items())


@pytest.mark.parametrize("source", ["archive", "disk"])
def test_ingested_lines_have_correct_byte_offsets(
    spark, as_if_large, archive, tmp_path, source
):
    data_dir, files = archive
    if source == "archive":
        root, ingested_df = "", raw_files.ingest_raw_files(spark, data_dir)
    else:
        # large.txt spans several input splits and deliberately contains invalid UTF-8.
        files = files | {"in/more/mark.gz": gzip.compress(b"\xef\xbb\xbfa\r\nb")}
        files["in/more/large.txt"] = (
            b"\xef\xbb\xbf" + b"\xc3\xa9\r\n\xff\r\r\n\n" * 7000
        )
        root, output_path = write_files(tmp_path / "tree", files), str(
            tmp_path / "table"
        )
        write_line_table(JobFiles(spark, root, output_path, recursive=True))
        ingested_df = spark.read.parquet(output_path)
    lines_by_file = defaultdict(list)
    for file_id, offset, feed, line in sorted(
        collect_tuples(ingested_df.drop("landed_at"))
    ):
        lines_by_file[file_id, feed].append((offset, line))

    def split_with_offsets(content):
        bom_length = 3 * content.startswith(b"\xef\xbb\xbf")
        starts = [
            bom_length,
            *(ending.end() for ending in re.finditer(b"\r\n|\r|\n", content)),
        ]
        line_pattern = re.compile(b"[^\r\n]*")
        raw_lines = (
            (start, line_pattern.match(content, start)[0])
            for start in starts
            if start < len(content)
        )
        return tuple(
            (start, raw_line.decode(errors="replace")) for start, raw_line in raw_lines
        )

    expected = Counter(
        (PurePath(root, path).parent.name, lines)
        for path, file_bytes in files.items()
        if not is_hidden(path)
        and (lines := split_with_offsets(decompress_content(path, file_bytes)))
    )
    assert (
        Counter((feed, tuple(lines)) for (_, feed), lines in lines_by_file.items())
        == expected
    )


def test_archive_scan_does_not_shuffle(spark, odd_data):
    assert "Exchange" not in get_physical_plan(raw_files.text_scan(spark, odd_data))


@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"\r", b"\n", b"\xef\xbb", b"\xbf"])),
        min_size=1,
    )
)
def test_line_splitting_ignores_gzip_member_boundaries(members):
    contents = [b"".join(member) for member in members]

    def collect_lines(path, file_bytes):
        return [
            line
            for batch in iter_lines_with_offsets(path, memoryview(file_bytes))
            for line in zip(*batch)
        ]

    assert collect_lines(
        "a.gz", b"".join(map(gzip.compress, contents))
    ) == collect_lines("a", b"".join(contents))


def test_gzip_decompression_uses_linear_time_and_bounded_memory():
    def time_decompression(n_members):
        compressed = memoryview(gzip.compress(bytes(range(256)) * 2) * n_members)
        timer = timeit.Timer(
            lambda: list(iter_content_chunks("log.gz", compressed)),
            timer=time.thread_time,
        )
        return min(timer.repeat(number=1, repeat=3))

    assert time_decompression(40_000) < 24 * time_decompression(5_000)

    compressed = memoryview(gzip.compress((b"x" * 999 + b"\n") * 100_000))
    tracemalloc.start()
    n_lines = sum(
        len(lines) for _, lines in iter_lines_with_offsets("large.gz", compressed)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_lines == 100_000 and peak_bytes < 16 * CHUNK_BYTES


@pytest.mark.parametrize(
    "query",
    [
        raw_files.text_scan,
        raw_files.raw_files_word_count_job,
        raw_files.ingest_raw_files,
        raw_files.input_file_audit,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert collect_tuples(query(spark, empty_data)) == []


def test_input_file_audit_matches_reference(spark, archive):
    def build_audit_row(path, content):
        if content is None:
            return (path, "damaged", *[None] * 6)
        line_ending_counts = Counter(re.findall(b"\r\n|\r|\n", content))
        return (
            path,
            "hidden" if is_hidden(path) else "ok" if content else "empty",
            len(content),
            content.startswith(b"\xef\xbb\xbf"),
            content.decode(errors="ignore").encode() == content,
            *(line_ending_counts[ending] for ending in (b"\r\n", b"\n", b"\r")),
        )

    data_dir, files = archive
    expected = [
        build_audit_row(path, decompress_content(path, file_bytes))
        for path, file_bytes in files.items()
    ]
    assert sorted(
        collect_tuples(raw_files.input_file_audit(spark, data_dir))
    ) == sorted(expected)


@pytest.fixture(params=["disk", "archive"])
def read(request, spark, tmp_path):
    """Return a function that reads files by relative path and counts (path, line) pairs."""

    def read_from_disk(files, paths, recursive=False):
        # Hidden directory names in the root path must not cause its files to be skipped.
        root = write_files(tmp_path / ".state" / "_tree", files)
        lines_df = read_lines_with_metadata(
            spark, [f"{root}/{path}" for path in paths], recursive
        )
        return Counter(
            (unquote(urlparse(uri).path).removeprefix(f"{root}/"), line)
            for uri, line in collect_tuples(lines_df.select("file_path", "line"))
        )

    def read_from_archive(files, paths, recursive=False):
        rows = [(path, JUNE_1, file_bytes) for path, file_bytes in files.items()]
        lines_df = read_archived_lines(
            spark.createDataFrame(rows, ARCHIVE_SCHEMA), paths, recursive
        )
        return Counter(collect_tuples(lines_df.select("file_path", "line")))

    return read_from_disk if request.param == "disk" else read_from_archive


@pytest.mark.parametrize(
    "paths",
    [
        ["in/notes/mixed.txt"],
        ["in/notes", "in/logs"],
        ["in/notes", "in/notes", "in/notes/mixed.txt"],
        ["in/*/*", "in/notes", "in/*/*.gz"],
        ["in/l?gs", "in/[!l]*/m*.txt"],
        ["in"],
    ],
)
def test_reads_files_directories_and_globs(read, paths):
    assert read(RAW_FILES, paths) == count_expected_lines(
        RAW_FILES, make_glob_match_counter(*paths)
    )


def test_root_path_reads_only_top_level_files(read):
    assert read(RAW_FILES, ["."]) == Counter([("top.txt", "")])


def test_glob_supports_brace_expansion(read):
    expected = count_expected_lines(
        RAW_FILES, make_glob_match_counter("in/notes", "in/logs")
    )
    assert read(RAW_FILES, ["in/{notes,lo*}"]) == expected


def test_reads_directories_recursively(read, archive):
    _, files = archive
    top_level_paths = sorted({path.split("/")[0] for path in files})
    assert read(files, top_level_paths, recursive=True) == count_expected_lines(files)


@pytest.mark.parametrize("path", ["in/absent", "in/*/*.csv"])
def test_unmatched_path_raises(read, path):
    with pytest.raises(Exception, match="matches nothing|PATH_NOT_FOUND"):
        read(RAW_FILES, ["in/notes", path])


def test_corrupt_gzip_file_raises(read):
    # Deliberately truncate the gzip stream.
    files = {"in/cut.gz": gzip.compress(b"some text\n" * 99)[:-12]}
    with pytest.raises(Exception, match="cut.gz"):
        read(files, ["in"])


def test_position_preserves_line_order_across_splits(spark, as_if_large, tmp_path):
    lines = [f"line {number}" for number in range(9000)]
    lines_df = read_lines_with_metadata(
        spark, write_files(tmp_path, {"big": "\n".join(lines)})
    )
    assert lines_df.select("position.block").distinct().count() > 3
    assert values(lines_df.orderBy("position").select("line")) == lines


def test_embedded_metadata_parsing_preserves_tabs_in_line(spark, tmp_path):
    write_files(tmp_path, {"good": "-5\t1\t20\ta\tb\n7\t1\t0\t\n", "bad": "no stamp\n"})
    parsed_df = read_lines_with_embedded_metadata(spark, f"{tmp_path}/good").drop(
        "landed_at"
    )
    assert collect_tuples(parsed_df) == [(1, 20, "a\tb"), (1, 0, "")]
    with pytest.raises(Exception, match="no stamp"):
        read_lines_with_embedded_metadata(spark, f"{tmp_path}/bad").collect()


def test_subdirectories_are_listed_only_when_recursive(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a [1].txt": "a", "deep/er/b.txt": "b", "only/more/c.txt": "c"}
    )
    assert len(read_lines(spark, input_dir).inputFiles()) == 1
    assert len(read_lines(spark, input_dir, recursive=True).inputFiles()) == 3
    assert values(read_lines(spark, f"{input_dir}/only")) == []
