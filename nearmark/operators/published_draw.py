"""Reproduce NumPy's ``default_rng(seed).choice(n, m, replace=False)`` with memory use independent of n.

Published holdouts were sampled with that call. It runs one *step* for each of the last m of n indices, and each step
picks a *target* index no greater than its own. For large m the steps descend, swapping their index with the target in an
array of all n indices (Fisher-Yates shuffle); otherwise they ascend (Floyd's algorithm). In both cases the (step, target)
pairs alone determine the sample. Link each target to the lowest step above it that picked it. Every target below the
last m indices is sampled and starts a chain of links. The indices where those chains end are excluded, and the rest of
the last m are sampled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearmark.functions import arrow
from nearmark.functions.sql import aggregate, with_columns
from nearmark.operators.ordering import NARROW_ROW_BYTES, positions
from nearmark.runtime import empty_dataframe, pin, repartition_for_expansion

# NumPy uses Fisher-Yates when n > SHUFFLES_ABOVE_ROWS and m > n // SHUFFLES_ABOVE_ONE_IN.
SHUFFLES_ABOVE_ROWS = 10_000
SHUFFLES_ABOVE_ONE_IN = 50
STEPS_AT_A_TIME = 1 << 20

SIZE_COLUMNS = ["dataset", "n_rows", "n_held"]
STEP_RANGES_SCHEMA = (
    "dataset string, n_rows bigint, n_held bigint, n_done bigint, state string"
)
PICKS_SCHEMA = "dataset string, is_below boolean, step bigint, target bigint"


def _generate_picks(
    rng: np.random.Generator, size: dict, n_done: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next range of steps, in execution order, and their targets."""
    n_rows, n_held = size["n_rows"], size["n_held"]
    iterations = np.arange(n_done, min(n_done + STEPS_AT_A_TIME, n_held))
    is_shuffle = (
        n_rows > SHUFFLES_ABOVE_ROWS and n_held > n_rows // SHUFFLES_ABOVE_ONE_IN
    )
    steps = n_rows - 1 - iterations if is_shuffle else n_rows - n_held + iterations
    return steps, rng.integers(0, steps, endpoint=True)


def sample_in_memory(n_rows: int, n_held: int, seed: int) -> np.ndarray:
    """Return a sorted sample of at most ``STEPS_AT_A_TIME`` indices, storing only the indices that its steps touch."""
    steps, targets = _generate_picks(
        np.random.default_rng(seed), {"n_rows": n_rows, "n_held": n_held}, 0
    )
    tail_start = n_rows - n_held
    link_indices = np.flatnonzero(targets < steps)
    link_indices = link_indices[np.argsort(steps[link_indices])]
    unique_targets, first_indices = np.unique(targets[link_indices], return_index=True)
    successors = steps[link_indices[first_indices]]
    is_below = unique_targets < tail_start
    next_steps = np.arange(tail_start, n_rows)
    next_steps[unique_targets[~is_below] - tail_start] = successors[~is_below]
    chain_ends = successors[is_below]
    while (next_steps[chain_ends - tail_start] != chain_ends).any():
        chain_ends = next_steps[chain_ends - tail_start]
    return np.r_[unique_targets[is_below], np.setdiff1d(steps, chain_ends)]


def _snapshot_rng_states(size: pa.RecordBatch, seed: int) -> Iterator[pa.RecordBatch]:
    """Yield the RNG state at the start of each range of steps.

    Picks use rejection sampling, so the RNG cannot jump ahead. It is advanced by generating picks and discarding them.
    """
    rng = np.random.default_rng(seed)
    size_row = size.to_pylist()[0]
    for n_done in range(0, size_row["n_held"], STEPS_AT_A_TIME):
        yield arrow.labelled(
            size,
            SIZE_COLUMNS,
            n_done=[n_done],
            state=[json.dumps(rng.bit_generator.state)],
        )
        _generate_picks(rng, size_row, n_done)


def _replay_picks(stretch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng()
    snapshot = stretch.to_pylist()[0]
    rng.bit_generator.state = json.loads(snapshot["state"])
    steps, targets = _generate_picks(rng, snapshot, snapshot["n_done"])
    is_below = targets < snapshot["n_rows"] - snapshot["n_held"]
    yield arrow.labelled(
        stretch, ["dataset"], is_below=is_below, step=steps, target=targets
    )


def _resolve_chain_ends(links: DataFrame) -> DataFrame:
    """Traverse all chains with iterative joins. A chain continues with probability about m / 2n, so a few joins suffice."""
    next_steps = links.where("NOT is_below").selectExpr(
        "dataset", "target AS source_id", "step"
    )
    chain_ends = empty_dataframe(links.sparkSession, "dataset string, source_id bigint")
    active_chains = links.where("is_below")
    while True:
        frontier = active_chains.selectExpr("dataset", "step AS source_id")
        joined = pin(
            frontier.join(next_steps.hint("merge"), ["source_id", "dataset"], "left"),
            n_moving="count(step)",
        )
        chain_ends = chain_ends.unionByName(
            joined.frame.where("step IS NULL").drop("step")
        )
        if not joined.measures["n_moving"]:
            return chain_ends
        active_chains = joined.frame.where("step IS NOT NULL")


def _sample_with_joins(sizes: DataFrame, seed: int) -> DataFrame:
    step_ranges = pin(
        sizes.mapInArrow(
            arrow.flat_map_rows(lambda size: _snapshot_rng_states(size, seed)),
            STEP_RANGES_SCHEMA,
        )
    )
    n_steps = step_ranges.rows * STEPS_AT_A_TIME
    picks = repartition_for_expansion(
        step_ranges.frame, n_steps * NARROW_ROW_BYTES
    ).mapInArrow(arrow.flat_map_rows(_replay_picks), PICKS_SCHEMA)
    links = pin(
        aggregate(
            picks.where("target < step"),
            ["target", "dataset", "is_below"],
            step="min(step)",
        )
    ).frame
    tail_ids = with_columns(
        positions(sizes, "n_held", "turn", n_steps), source_id="n_rows - n_held + turn"
    )
    sampled_tail_ids = tail_ids.join(
        _resolve_chain_ends(links).hint("merge"), ["source_id", "dataset"], "left_anti"
    )
    return sampled_tail_ids.select("dataset", "source_id").union(
        links.where("is_below").select("dataset", "target")
    )


def sample_like_numpy(sizes: DataFrame, most_held: int, seed: int) -> DataFrame:
    """For each ``dataset`` in ``sizes``, return the ``n_held`` of ``n_rows`` indices that NumPy samples, as ``source_id``.

    Samples of up to about a million rows run in one task. For larger ones, each task replays one range of steps and
    joins resolve the chains, so per-task memory does not grow with m either. Both paths return the same rows.
    """
    sizes = sizes.selectExpr(
        "dataset", "bigint(n_rows) AS n_rows", "bigint(n_held) AS n_held"
    )
    if most_held > STEPS_AT_A_TIME:
        return _sample_with_joins(sizes, seed)

    def sample_dataset(size: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sampled_ids = sample_in_memory(
            size["n_rows"][0].as_py(), size["n_held"][0].as_py(), seed
        )
        yield arrow.labelled(size, ["dataset"], source_id=sampled_ids)

    return sizes.mapInArrow(
        arrow.flat_map_rows(sample_dataset), "dataset string, source_id bigint"
    )
