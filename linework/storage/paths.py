"""Glob utilities, and validation that prevents an output from overwriting an input."""

import re
from collections.abc import Iterable
from itertools import product, takewhile

from pyspark.sql import SparkSession

from linework.storage import filesystem
from linework.storage.filesystem import Location

_GLOB_TOKEN_PATTERN = re.compile(r"\\.|\[[^\]/]+\]|\{[^{}]*\}|.", re.DOTALL)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def split_path(path: str) -> list[str]:
    """Split a path into its non-empty segments."""
    return [segment for segment in path.split("/") if segment]


def get_literal_prefix_depth(glob: str) -> int:
    """Count the leading segments of a glob that contain no wildcards."""
    if any(
        token[0] == "{" and "/" in token for token in _GLOB_TOKEN_PATTERN.findall(glob)
    ):
        raise ValueError(
            f"give alternatives that hold a slash as separate paths: {glob}"
        )

    def is_literal(segment: str) -> bool:
        return not any(
            token[0] in "*?[{" for token in _GLOB_TOKEN_PATTERN.findall(segment)
        )

    return len(list(takewhile(is_literal, split_path(glob))))


def glob_regex(glob: str) -> str:
    """Translate a glob to a regex. Supports ``*``, ``?``, ``[a-z]`` and ``{a,b}``."""

    def translate_token(token: str) -> str:
        if len(token) == 1:
            return {"*": "[^/]*", "?": "[^/]"}.get(token) or re.escape(token)
        if token[0] == "{":
            return "(?:" + "|".join(map(glob_regex, token[1:-1].split(","))) + ")"
        if token[0] == "[":
            return "(?!/)" + token.replace("[!", "[^", 1)
        return re.escape(token[1])

    return "".join(map(translate_token, _GLOB_TOKEN_PATTERN.findall(glob)))


def _overwrites_input(output: Location, glob: Location, recursive: bool) -> bool:
    segments = split_path(output.path)
    patterns = split_path(glob.path)
    return (
        output.file_system == glob.file_system
        and (recursive or len(segments) <= len(patterns))
        and all(
            re.fullmatch(glob_regex(pattern), segment)
            for segment, pattern in zip(segments, patterns)
        )
    )


def validate_output_path(
    spark: SparkSession,
    output_path: str,
    input_paths: Iterable[str],
    recursive: bool = False,
) -> None:
    """Reject an output path that equals or contains an input, as writing would destroy the input.

    With ``recursive``, everything under an input directory also counts as input. An existing file,
    the working directory and its ancestors are also rejected as likely mistakes.
    """
    output_locations = filesystem.resolve_location_aliases(spark, output_path)

    def would_overwrite(path: str, include_descendants: bool) -> bool:
        pairs = product(
            output_locations, filesystem.resolve_location_aliases(spark, path)
        )
        return any(
            _overwrites_input(target, glob, include_descendants)
            for target, glob in pairs
        )

    for path in input_paths:
        if would_overwrite(path, recursive):
            raise ValueError(f"the output {output_path} overlaps the input {path}")
    if would_overwrite(".", include_descendants=False):
        raise ValueError(f"the output {output_path} is or holds the working folder")
    if filesystem.is_file(spark, output_path):
        raise ValueError(f"the output {output_path} is a file, not a folder")
