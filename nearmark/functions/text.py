"""SQL expressions for parsing lines of word-vector text files."""

from __future__ import annotations

# Token delimiters: Unicode whitespace and the four ASCII separator control characters.
WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1C-\x1F"
# ASCII digits with an optional sign, decimal point and exponent, or a case-insensitive nan, inf or infinity.
NUMBER_PATTERN = r"[+-]?+(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|(?i:nan|infinity|inf))"

# The printable ASCII branch is only a fast path: a plain range is much cheaper to match.
_TOKEN_PATTERN = rf"(?:[!-~]++|[^{WHITESPACE_CHARS}])++"


def tokens(line: str) -> str:
    """Split the line into whitespace-delimited tokens."""
    return f"regexp_extract_all({line}, r'{_TOKEN_PATTERN}', 0)"


def has_numeric_tail(line: str) -> str:
    """Check that the line has at least one token and that every token after the first is numeric.

    Uses a regex because Spark's cast would also accept ``1f`` and ``0x1p3``.
    """
    return rf"{line} RLIKE r'\A[{WHITESPACE_CHARS}]*+{_TOKEN_PATTERN}(?:[{WHITESPACE_CHARS}]++{NUMBER_PATTERN})*+[{WHITESPACE_CHARS}]*+\z'"


def parse_numeric_tail(line_tokens: str) -> str:
    """Parse the tokens after the first, which must be numeric, as float32. Overflow becomes infinity."""
    parsed = f"try_cast(slice({line_tokens}, 2, size({line_tokens})) AS array<float>)"
    # Signed NaNs are the only valid numbers that the cast cannot parse.
    return f"transform({parsed}, x -> coalesce(x, float('nan')))"


def parse_positive_integer(token: str) -> str:
    """Parse the token as a positive integer, or null if it is not one. Overflow saturates at the bigint maximum."""
    value = f"coalesce(try_cast({token} AS bigint), {2**63 - 1}L)"
    return rf"IF({token} RLIKE r'\A\+?0*+[0-9]++\z', {value}, NULL)"
