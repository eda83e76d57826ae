"""Size-aware joins: broadcast a small table, otherwise use a Bloom-filtered, sort-merge or salted join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    count,
    desc,
    expr,
    pmod,
    xxhash64,
)

from nearmark.runtime import CheckpointedFrame, broadcast_limit, pin

HASH_TABLE_BYTES_PER_ROW = 64
ROWS_PER_SALT = 100_000
MAX_SALTED_KEYS = 100_000
# The Bloom filter is stored as a table of indexed 64-bit words. Above MAX_KEYS_PER_WORD keys per word, its false
# positive rate is close to 50%.
FILTER_BYTES_PER_WORD = 2 * 16 + HASH_TABLE_BYTES_PER_ROW
BITS_PER_KEY = 3
MAX_KEYS_PER_WORD = 32


def fits_broadcast(table: CheckpointedFrame) -> bool:
    """Return whether the table fits the broadcast limit when held in memory both as rows and as a hash table."""
    required_bytes = 2 * table.nbytes + HASH_TABLE_BYTES_PER_ROW * table.rows
    return required_bytes <= broadcast_limit(table.frame.sparkSession)


def attach(
    rows: DataFrame, table: CheckpointedFrame, *on: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with ``table`` by broadcast or sort-merge join. Assumes ``rows`` has no skewed join keys."""
    return rows.join(
        table.frame.hint("broadcast" if fits_broadcast(table) else "merge"),
        list(on),
        how,
    )


def _bloom_filter_bits(key: str, words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for the SQL expression ``key``."""
    mask_sql = " | ".join(
        f"shiftleft(1L, hash({key}, {seed}) & 63)" for seed in range(BITS_PER_KEY)
    )
    return expr(f"pmod(xxhash64({key}), {words}) AS _word"), expr(
        f"{mask_sql} AS _bits"
    )


def bloom_filtered_join(
    rows: DataFrame, table: CheckpointedFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join like :func:`attach`, optimised for wide ``rows``, such as texts, where many have no match.

    If ``table`` is too large to broadcast, broadcast a Bloom filter of its keys, capped at the broadcast limit, and
    shuffle only the rows that pass it. Join types that keep unmatched rows rescan the rest instead of shuffling them.
    """
    num_words = min(
        table.rows, broadcast_limit(rows.sparkSession) // FILTER_BYTES_PER_WORD
    )
    if fits_broadcast(table) or table.rows > MAX_KEYS_PER_WORD * num_words:
        return attach(rows, table, on, how=how)
    bloom_cols = _bloom_filter_bits(
        f"CAST({on} AS {dict(table.frame.dtypes)[on]})", num_words
    )
    bloom_filter = pin(
        table.frame.select(*bloom_cols)
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_set"))
    )
    probed = attach(rows.select("*", *bloom_cols), bloom_filter, "_word", how="left")
    may_match = expr("(coalesce(_set, 0) & _bits) = _bits")
    joined = attach(probed.where(may_match).select(*rows.columns), table, on, how=how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        probed.where(~may_match).select(*rows.columns), allowMissingColumns=True
    )


def salted_join(
    rows: DataFrame, table: CheckpointedFrame, *on: str, how: str = "inner"
) -> DataFrame:
    """Join like :func:`attach`, for distinct ``rows`` whose join keys may be arbitrarily skewed.

    Each hot key is spread over a number of salts proportional to its row count, and only hot keys are replicated in
    ``table``. A hot key left unsalted accounts for at most 1 / ``MAX_SALTED_KEYS`` of the rows.
    """
    if fits_broadcast(table):
        return attach(rows, table, *on, how=how)
    key_hash = xxhash64(*on).alias("_key")
    salt_counts = (
        rows.groupBy(key_hash)
        .agg(ceil(count("*") / ROWS_PER_SALT).alias("_salts"))
        .where("_salts > 1")
    )
    hot_keys = broadcast(
        pin(salt_counts.orderBy(desc("_salts"), "_key").limit(MAX_SALTED_KEYS)).frame
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(hot_keys, "_key", "left")
            .fillna({"_salts": 1})
        )

    salted = with_salt_count(rows).select(
        *rows.columns, pmod(xxhash64(*rows.columns), "_salts").alias("_salt")
    )
    replicated = with_salt_count(table.frame).selectExpr(
        *table.frame.columns, "explode(sequence(0L, _salts - 1)) AS _salt"
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")
