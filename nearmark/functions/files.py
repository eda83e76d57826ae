"""SQL expressions for file names and file headers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

MAX_NAME_BYTES = 180


def file_extension(path: str) -> str:
    """Extract the lowercase file extension, or an empty string if the file name has no dot.

    Uses ``translate`` because only ASCII letters matter, and ``lower`` costs every JVM seconds to load case tables.
    """
    return rf"translate(regexp_extract({path}, r'\.([^./]*)\z', 1), '{ascii_uppercase}', '{ascii_lowercase}')"


def sanitize_name(name: str) -> str:
    """Convert any string to a safe file name. Distinct inputs stay distinct and ordinary names are unchanged.

    Names come from the data, so they must not allow path traversal, create hidden files, or collide
    with the library's own entries, which start with a dot or an underscore.
    """
    escaped = (
        f"replace(replace(replace({name}, '%', '%25'), '/', '%2F'), chr(0), '%00')"
    )
    prefixed = rf"regexp_replace({escaped}, r'\A(?=[._]|\z)', '%')"
    return f"IF(octet_length({escaped}) > {MAX_NAME_BYTES}, concat('%%', md5({name})), {prefixed})"


def sanitize_path(path: str) -> str:
    """Apply :func:`sanitize_name` to every segment of a relative path."""
    return f"array_join(transform(split({path}, '/'), step -> {sanitize_name('step')}), '/')"


def dataset_file_path(dataset: str, role: str, layout: str) -> str:
    """Build the path of a benchmark dataset file: ``NAME/NAME_ROLE.LAYOUT``."""
    return f"format_string('%1$s/%1$s_%2$s.%3$s', {sanitize_name(dataset)}, {role}, {layout})"


def uint32_at(data: str, offset: int) -> str:
    """Read the little-endian uint32 at byte ``offset``, or null if ``data`` is too short."""
    big_endian = ", ".join(
        f"substring({data}, {offset + position}, 1)" for position in (4, 3, 2, 1)
    )
    return f"IF(length({data}) >= {offset + 4}, bigint(conv(hex(concat({big_endian})), 16, 10)), NULL)"


def signature(*parts: str) -> str:
    """Hash everything that an output depends on, so that up-to-date outputs can be detected."""
    return f"md5(to_json(struct({', '.join(parts)}), map('timeZone', 'UTC')))"
