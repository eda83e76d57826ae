"""Unit tests for the SQL expressions."""

import math

import numpy as np

from nearmark.functions import files, vectors
from nearmark.sources.text import parse_lines
from tests.comparing import assert_same_rows, collect_rows
from tests.making import frame


def lines(spark, texts):
    return frame(
        spark,
        "text_lines",
        [("file", line_no, text) for line_no, text in enumerate(texts)],
    )


def test_tokenization_matches_python_str_split(spark):
    texts = [f"a{chr(code_point)}1" for code_point in range(0x3100)]
    expected = [(line_no, len(text.split())) for line_no, text in enumerate(texts)]
    assert_same_rows(
        parse_lines(lines(spark, texts)).select("line_no", "n_tokens"), expected
    )


def test_parses_long_tokens_and_lines_without_truncation(spark):
    parsed_df = parse_lines(lines(spark, ["äx" * 200_000 + " -1.5e0" * 50_000]))
    assert collect_rows(
        parsed_df.selectExpr("length(token)", "size(embedding)", "array_max(embedding)")
    ) == [(400_000, 50_000, -1.5)]


def test_parses_numbers_to_nearest_float32_without_double_rounding(spark):
    just_above_midpoint = "1.00000005960464477539062500000001"
    parsed_df = parse_lines(
        lines(spark, [f"word {just_above_midpoint} 4e38 -iNf +nan"])
    )
    assert_same_rows(
        parsed_df.select("embedding"),
        [([float(np.nextafter(np.float32(1), 2)), math.inf, -math.inf, math.nan],)],
    )


def test_squared_l2_avoids_catastrophic_cancellation(spark):
    assert (
        spark.sql(
            f"SELECT {vectors.squared_l2('array(10000F, 10000F)', 'array(10001F, 10000F)')}"
        ).first()[0]
        == 1
    )


def test_sanitized_names_are_unique_not_hidden_and_prevent_path_traversal(spark):
    unsafe_names = [
        "",
        "%",
        ".",
        "..",
        "%.",
        "_tables",
        "a/b",
        "a%2Fb",
        "\0",
        "x" * 300,
        "x" * 301,
    ]
    names = [
        row[0]
        for row in collect_rows(
            lines(spark, [*unsafe_names, "Grün feld-2"]).selectExpr(
                files.sanitize_name("line_text")
            )
        )
    ]
    assert len(set(names)) == len(names) and names[-1] == "Grün feld-2"
    assert all(
        0 < len(name) < 200 and name[0] not in "._" and not set(name) & {"/", "\0"}
        for name in names
    )
