"""Parse word-vector text files: one word and its components per line, with an optional ``rows dim`` header.

Input rows have ``file_path``, ``line_no`` and ``line_text``. ``line_no`` is a sort key and may have gaps.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession

from nearmark.functions import text
from nearmark.functions.sql import aggregate, first_matching_label, over, with_columns
from nearmark.operators.ordering import number_rows
from nearmark.runtime import CheckpointedFrame, pin

# Exclude shorter lines from dimension inference, so a ``rows dim`` header is never mistaken for a vector.
HAS_MIN_TOKENS = "n_tokens >= 3"
NO_LIMIT = f"{2**63 - 1}L"


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers would silently skip the file because of its name."""
    file_name = posixpath.basename(path)
    return file_name.startswith(("_", ".")) or file_name.endswith("._COPYING_")


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the lines of text files in parallel, replacing invalid UTF-8.

    A split of n bytes has at most n + 1 lines, so numbering from twice its start offset avoids collisions.
    Paths are treated as literals, not glob patterns.
    """
    if hidden_path := next(filter(is_hidden, paths), None):
        raise ValueError(
            f"Cannot read {hidden_path}: Spark skips names that start with '_' or '.'; please rename it"
        )
    lines = spark.read.text(
        [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    ).selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS arrival",
        "make_valid_utf8(value) AS line_text",
    )
    line_no_expr = f"2 * split_start + row_number() {over(['file_path', 'split_start'], 'arrival')}"
    return lines.selectExpr("file_path", f"{line_no_expr} AS line_no", "line_text")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``n_tokens``, its first ``token``, ``is_numeric`` and, if numeric, ``embedding``.

    ``count_1`` and ``count_2`` are the first two tokens parsed as header fields.
    """
    tokenized = with_columns(
        lines,
        tokens=text.tokens("line_text"),
        is_numeric=text.has_numeric_tail("line_text"),
    )
    return tokenized.selectExpr(
        "file_path",
        "line_no",
        "size(tokens) AS n_tokens",
        "is_numeric",
        f"{text.parse_positive_integer('get(tokens, 0)')} AS count_1",
        f"{text.parse_positive_integer('get(tokens, 1)')} AS count_2",
        "get(tokens, 0) AS token",
        f"IF(is_numeric, {text.parse_numeric_tail('tokens')}, NULL) AS embedding",
    )


def summarize_first_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return each file's first line parsed as a header, and the dimension of its first line with enough tokens."""
    return aggregate(
        parsed_lines,
        ["file_path"],
        first_line="min(line_no)",
        claimed_rows="min_by(count_1, line_no)",
        claimed_dim="min_by(count_2, line_no)",
        first_width=f"min_by(n_tokens - 1, line_no) FILTER (WHERE {HAS_MIN_TOKENS})",
    )


def infer_text_shapes(
    first_line_stats: DataFrame, headed: str, max_vectors: str = "NULL"
) -> DataFrame:
    """Infer each file's ``dim`` (null if unknown), ``header_line`` and ``row_limit``.

    ``headed`` is a SQL predicate matching files with a header. ``max_vectors`` is a SQL expression that caps the row count.
    """
    return first_line_stats.selectExpr(
        "* EXCEPT (first_line, claimed_rows, claimed_dim, first_width)",
        f"IF({headed}, IF(claimed_rows IS NULL, NULL, claimed_dim), first_width) AS dim",
        f"IF({headed} AND dim IS NOT NULL, first_line, NULL) AS header_line",
        f"least(IF({headed}, claimed_rows, NULL), {max_vectors}, {NO_LIMIT}) AS row_limit",
    )


def _validate_data_lines(
    parsed_lines: DataFrame, shapes: CheckpointedFrame
) -> DataFrame:
    """Drop header lines and add a rejection ``reason``, which is null for valid lines."""
    data_lines = parsed_lines.join(shapes.as_lookup(), "file_path").where(
        "NOT line_no <=> header_line"
    )
    rejection_rules = {
        "no_dimension": "dim IS NULL",
        "token_count": "n_tokens - 1 != dim",
        "not_numeric": "NOT is_numeric",
    }
    return with_columns(data_lines, reason=first_matching_label(rejection_rules))


def extract_word_vectors(
    parsed_lines: DataFrame, shapes: CheckpointedFrame, label_cols: list[str]
) -> DataFrame:
    """Extract up to ``row_limit`` valid lines for each row of ``shapes``, which is keyed by ``label_cols``.

    Returns ``label_cols``, a 0-based ``vec_id`` in line order, ``token`` and ``embedding``.
    """
    valid_lines = (
        _validate_data_lines(parsed_lines, shapes)
        .where("reason IS NULL")
        .select(*label_cols, "row_limit", "line_no", "token", "embedding")
    )
    numbered = number_rows(
        valid_lines, [*label_cols, "row_limit"], "line_no", "vec_id", limit="row_limit"
    )
    return numbered.select(*label_cols, "vec_id", "token", "embedding")


def read_word_vectors(
    lines: DataFrame, headed: bool, max_vectors: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`extract_word_vectors` output for every ``file_path``, and the files of unknown dimension."""
    if max_vectors is not None and max_vectors < 1:
        raise ValueError(f"max_vectors must be positive, not {max_vectors}")
    parsed_lines = pin(parse_lines(lines)).frame
    shapes = pin(
        infer_text_shapes(
            summarize_first_lines(parsed_lines),
            str(headed),
            "NULL" if max_vectors is None else str(max_vectors),
        )
    )
    unreadable_files = shapes.frame.where("dim IS NULL").selectExpr(
        "file_path", "'no_dimension' AS problem"
    )
    return extract_word_vectors(parsed_lines, shapes, ["file_path"]), unreadable_files


def find_rejected_lines(lines: DataFrame, headed: str) -> DataFrame:
    """Return the malformed lines that a conversion skips, with ``n_tokens`` and the rejection ``reason``."""
    parsed_lines = pin(parse_lines(lines).drop("token", "embedding")).frame
    rejected_lines = _validate_data_lines(
        parsed_lines,
        pin(infer_text_shapes(summarize_first_lines(parsed_lines), headed)),
    ).where("reason IS NOT NULL")
    return rejected_lines.select(
        "file_path", "line_no", "n_tokens", "reason"
    ).distinct()


def summarize_line_widths(lines: DataFrame) -> DataFrame:
    """Return, per file, the dimension inferred from the first line with enough tokens and the most common dimension."""
    width_expr = f"IF({HAS_MIN_TOKENS}, n_tokens - 1, NULL) AS width"
    line_widths = (
        parse_lines(lines).selectExpr("file_path", "line_no", width_expr).distinct()
    )
    width_counts = aggregate(
        line_widths, ["file_path", "width"], n="count(*)", first_line="min(line_no)"
    )
    non_null_filter = "FILTER (WHERE width IS NOT NULL)"
    return aggregate(
        width_counts,
        ["file_path"],
        dim=f"min_by(width, first_line) {non_null_filter}",
        dim_line_no=f"min(first_line) {non_null_filter}",
        common_dim=f"min_by(width, struct(-n, width)) {non_null_filter}",
        n_lines="sum(n)",
        n_fitting=f"coalesce(min_by(n, first_line) {non_null_filter}, 0)",
    )
