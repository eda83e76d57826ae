"""Compute a digest for every prefix of every conversation.

A prefix digest is the XOR of the 128-bit hashes of its turns, each hashed together with its depth. Unlike a hash
chain, this is a running aggregate, so a long conversation can be split into spans and processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearmark.functions.sql import aggregate, with_columns
from nearmark.runtime import CheckpointedFrame, pin

DIGEST_BYTES = 16
ROOT_DIGEST = f"X'{'00' * DIGEST_BYTES}'"
# A span is 4,096 consecutive turn numbers of one conversation.
SPAN_BITS = 12
SPAN_KEYS = ["conv_id", "span"]
DIGEST_HALVES = ("high", "low")

SPAN_WINDOW = "OVER (PARTITION BY conv_id, span ORDER BY turn, said)"
RUNNING_SPAN_WINDOW = (
    "OVER (PARTITION BY conv_id, span ORDER BY depth ROWS UNBOUNDED PRECEDING)"
)
PRECEDING_SPANS_WINDOW = "OVER (PARTITION BY conv_id ORDER BY span ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _halves_to_binary(halves: list[str]) -> str:
    return (
        "unhex(" + " || ".join(f"lpad(hex({half}), 16, '0')" for half in halves) + ")"
    )


def _hash_turns(turns: DataFrame, tokens: str) -> CheckpointedFrame:
    """Hash each turn's role and text into the ``said`` column. This is the only pass over the texts."""
    role = "coalesce(role, '')"
    text = "coalesce(text, '')"
    length_prefixed = f"concat(octet_length({role}), ':', {role}, {text})"
    hashed_turns = turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        f"coalesce(shiftright(bigint(turn), {SPAN_BITS}), {-(2**63)}L) AS span",
        f"unhex(left(sha2({length_prefixed}, 256), {2 * DIGEST_BYTES})) AS said",
        f"coalesce(bigint({tokens}), 0) AS n_tokens",
    )
    return pin(hashed_turns, is_one_span="min(span) <=> max(span)")


def _with_depths(turns: DataFrame, is_one_span: bool) -> DataFrame:
    if is_one_span:
        turns = with_columns(turns, turns_before="0L", is_last_span="true")
    else:
        span_offsets = aggregate(turns, SPAN_KEYS, n="count(*)").selectExpr(
            *SPAN_KEYS,
            f"coalesce(sum(n) {PRECEDING_SPANS_WINDOW}, 0) AS turns_before",
            "lead(span) OVER (PARTITION BY conv_id ORDER BY span) IS NULL AS is_last_span",
        )
        turns = turns.join(span_offsets.hint("merge"), SPAN_KEYS)
    is_last = f"is_last_span AND lead(span) {SPAN_WINDOW} IS NULL"
    return with_columns(
        turns, depth=f"turns_before + row_number() {SPAN_WINDOW}", is_last=is_last
    )


def _with_node_digests(turns: DataFrame, is_one_span: bool) -> DataFrame:
    turns = with_columns(
        turns, **{half: f"xxhash64('{half}', depth, said)" for half in DIGEST_HALVES}
    )
    running_xor = {
        f"{half}_so_far": f"bit_xor({half}) {RUNNING_SPAN_WINDOW}"
        for half in DIGEST_HALVES
    }
    if not is_one_span:
        span_digests = aggregate(
            turns, SPAN_KEYS, **{half: f"bit_xor({half})" for half in DIGEST_HALVES}
        )
        preceding_xor = (
            f"coalesce(bit_xor({half}) {PRECEDING_SPANS_WINDOW}, 0) AS {half}_before"
            for half in DIGEST_HALVES
        )
        turns = turns.join(
            span_digests.selectExpr(*SPAN_KEYS, *preceding_xor).hint("merge"), SPAN_KEYS
        )
        running_xor = {
            name: f"{half}_before ^ {sql}"
            for half, (name, sql) in zip(DIGEST_HALVES, running_xor.items())
        }
    parent_halves = [f"{half}_so_far ^ {half}" for half in DIGEST_HALVES]
    return with_columns(
        with_columns(turns, **running_xor),
        node=_halves_to_binary(list(running_xor)),
        parent=_halves_to_binary(parent_halves),
    )


def build_prefix_paths(
    turns: DataFrame, conv_ids: DataFrame | None, tokens: str
) -> CheckpointedFrame:
    """Return one row per conversation and ``depth``, from 0 to the conversation's length.

    Each row has the digests of the prefix (``node``), its parent prefix (``parent``) and its last turn (``said``),
    that turn's ``n_tokens``, and ``is_last``, which is true for the complete conversation. The maximum depth is
    available as ``measures["depth"]``.
    """
    hashed_turns = _hash_turns(turns, tokens)
    is_one_span = hashed_turns.measures["is_one_span"]
    prefixes = _with_node_digests(
        _with_depths(hashed_turns.frame, is_one_span), is_one_span
    )
    conversations = hashed_turns.frame.selectExpr("conv_id", "false AS is_last")
    if conv_ids is not None:
        conversations = conversations.union(
            conv_ids.where("conv_id IS NOT NULL").selectExpr("bigint(conv_id)", "true")
        )
    root_prefixes = with_columns(
        aggregate(conversations, ["conv_id"], is_last="bool_and(is_last)"),
        depth="0L",
        n_tokens="0L",
        **dict.fromkeys(["node", "parent", "said"], ROOT_DIGEST),
    )
    return pin(
        root_prefixes.unionByName(prefixes.select(*root_prefixes.columns)),
        depth="max(depth)",
    )
