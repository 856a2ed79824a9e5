"""Viterbi decoding of long sequences using a parallel scan over max-plus matrices.

Entry ``[i, j]`` of a segment's transfer matrix is the best score of a path from entry state ``i``
to exit state ``j``. The matrices of adjacent segments are combined with the max-plus product, where
``max`` replaces addition and ``+`` replaces multiplication. The product is associative, so segments
can be reduced independently and merged in a tree. A full sequence starts and ends in state 0.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    collect_list,
    explode,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

MATRIX_TYPE = "array<array<double>>"
FAN_IN = 1024


def times(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus product of two matrices."""
    return (left[:, :, None] + right).max(axis=1)


def best_states(
    matrices: Sequence[np.ndarray], entry_state: int = 0, exit_state: int = 0
) -> list[int]:
    """Return the best path's state at each boundary, endpoints included. Ties pick the lower state."""
    forward_scores = accumulate(
        matrices[1:-1], times, initial=matrices[0][[entry_state]]
    )
    states = [exit_state]
    for scores, matrix in reversed(list(zip(forward_scores, matrices[1:]))):
        states.append(int(np.argmax(scores[0] + matrix[:, states[-1]])))
    return [entry_state, *reversed(states)]


def to_matrix_array(matrices: Sequence[np.ndarray]) -> pa.Array:
    """Convert matrices to an Arrow array of :data:`MATRIX_TYPE`."""
    return pa.array(
        [matrix.tolist() for matrix in matrices], pa.list_(pa.list_(pa.float64()))
    )


def _to_numpy_matrices(run: pa.Scalar) -> list[np.ndarray]:
    return [np.array(matrix) for matrix in run.as_py()]


def _multiply_runs(runs: pa.Array) -> pa.Array:
    return to_matrix_array([reduce(times, _to_numpy_matrices(run)) for run in runs])


def _inner_states(runs: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
    endpoints = zip(entries.to_pylist(), exits.to_pylist())
    states = [
        best_states(_to_numpy_matrices(run), *pair)
        for run, pair in zip(runs, endpoints)
    ]
    return pa.array(states, pa.list_(pa.int32()))


def boundary_states(
    parts: DataFrame, max_parts: int, fan_in: int = FAN_IN
) -> DataFrame:
    """Return each part's ``entry`` and ``exit`` state on the best path through its sequence.

    A tree reduction multiplies runs of ``fan_in`` consecutive matrices until one run remains. The
    states are then propagated back down the same tree. No task holds more than one run at a time.

    Args:
        parts: A DataFrame with ``sequence`` (non-null), ``part`` (contiguous from 0) and ``matrix``.
        max_parts: The number of parts in the longest sequence.
    """
    run_id = call_function("div", col("part"), lit(fan_in)).alias("part")
    sorted_matrices = sort_array(collect_list(struct("part", "matrix")))["matrix"]
    runs = parts.groupBy("sequence", run_id).agg(sorted_matrices.alias("matrices"))
    if max_parts <= fan_in:
        runs = runs.withColumns({"entry": lit(0), "exit": lit(0)})
    else:
        products = runs.withColumn(
            "matrix", arrow_udf(_multiply_runs, MATRIX_TYPE)("matrices")
        )
        parent_states = boundary_states(products, math.ceil(max_parts / fan_in), fan_in)
        runs = runs.join(parent_states, ["sequence", "part"])

    states = arrow_udf(_inner_states, "array<int>")("matrices", "entry", "exit")
    position = col("place")
    return (
        runs.select("sequence", "part", states.alias("states"))
        .withColumn("place", explode(sequence(lit(0), size("states") - 2)))
        .select(
            "sequence",
            (col("part") * fan_in + position).alias("part"),
            get("states", position).alias("entry"),
            get("states", position + 1).alias("exit"),
        )
    )
