"""Deduplicate a stream without a watermark."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from nearmark.functions.sql import with_columns

SPAN_BITS = 13


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Keep the first row for each combination of ``keys`` and the integer column ``position_col``.

    Rows can arrive arbitrarily late, so state can never be evicted, and ``dropDuplicates`` would
    store a key for every row. Positions are nearly consecutive, so each span of 8,192 positions is
    tracked in one compressed bitmap instead. Columns pass through pandas, which treats NaN as null.
    """
    columns = stream.columns

    def deduplicate_group(
        _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        bitmap = (
            zlib.decompress(state.get[0]) if state.exists else bytes(2**SPAN_BITS // 8)
        )
        seen = np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
        for pdf in batches:
            offsets = pdf[position_col].to_numpy() % len(seen)
            yield pdf.loc[~seen[offsets] & ~pdf[position_col].duplicated(), columns]
            seen[offsets] = True
        state.update((zlib.compress(np.packbits(seen)),))

    grouped = with_columns(
        stream, span=f"shiftright({position_col}, {SPAN_BITS})"
    ).groupBy("span", *keys)
    return grouped.applyInPandasWithState(
        deduplicate_group,
        stream.schema.toNullable(),
        "seen binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
