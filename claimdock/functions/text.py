"""SQL expressions for slicing and cleaning strings."""

from __future__ import annotations

from collections.abc import Iterable

# ASCII whitespace: codes 9 to 13 and 28 to 32.
_ASCII_WHITESPACE = "'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f '"

# Word separators in field names: selected punctuation and any Unicode whitespace.
_NAME_SEPARATOR_PATTERN = r"r'[:()\-?/\\.$%\p{IsWhite_Space}\x1c-\x1f]+'"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def array_of(columns: Iterable[str]) -> str:
    """Combine columns of the same type into an array, for use with higher-order functions."""
    return f"array({', '.join(map(quoted, columns))})"


def literal(text: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_whitespace(text: str) -> str:
    """Strip ASCII whitespace from both ends, removing padding with the faster `trim` first."""
    return f"btrim(trim({text}), {_ASCII_WHITESPACE})"


def slice_field(record: str, start_pos: int | str, width: int | str) -> str:
    """Extract a fixed-width field without trimming it.

    Pass ASCII records as binary: bytes are indexed directly, whereas in a string Spark has to
    count characters from the start for every field.
    """
    return f"cast(substring({record}, {start_pos}, {width}) as string)"


def field_text(record: str, start_pos: int | str, width: int | str) -> str:
    """Extract and trim a fixed-width field; see `slice_field`."""
    return trim_whitespace(slice_field(record, start_pos, width))


def is_printable_ascii(text: str) -> str:
    """Check whether a string is printable ASCII, which excludes all whitespace except spaces."""
    return rf"({text} rlike r'\A[ -~]*\z')"


def is_ascii(text: str) -> str:
    return f"(octet_length({text}) = length({text}))"


def is_utf8(data: str) -> str:
    """Check whether bytes are valid UTF-8, with a fast path that skips validation for ASCII."""
    latin1_text = f"decode(cast({data} as binary), 'ISO-8859-1')"
    is_valid = f"is_valid_utf8(cast({data} as string))"
    return f"(octet_length({latin1_text}) = octet_length({data}) or {is_valid})"


def line_ending(line: str) -> str:
    """Detect the line ending: 'crlf', 'lf', 'cr', or null if there is none."""
    return (
        rf"case when endswith({line}, '\r\n') then 'crlf' when endswith({line}, '\n') then 'lf' "
        rf"when endswith({line}, '\r') then 'cr' end"
    )


def strip_line_ending(line_bytes: str) -> str:
    """Convert a binary line to a string without its line ending, checking only the last bytes."""
    line = f"cast({line_bytes} as string)"
    ending_length = (
        rf"case when endswith({line}, '\r\n') then 2 "
        rf"when endswith({line}, '\n') or endswith({line}, '\r') then 1 else 0 end"
    )
    return f"cast(substring({line_bytes}, 1, length({line_bytes}) - {ending_length}) as string)"


def has_line_breaks(text: str) -> str:
    return rf"(contains({text}, '\n') or contains({text}, '\r'))"


def remove_line_breaks(text: str) -> str:
    """Remove every CR and LF, avoiding a copy when the string has none."""
    return rf"if({has_line_breaks(text)}, replace(replace({text}, '\n'), '\r'), {text})"


def extract_non_ascii(text: str) -> str:
    """Extract all characters above code point 127 into an array."""
    return rf"regexp_extract_all({text}, r'[^\x00-\x7f]', 0)"


def split_into_chunks(text: str, size: int | str) -> str:
    """Split a string into chunks of `size` characters in one pass; the last may be shorter."""
    return f"regexp_extract_all({text}, concat('(?s).{{1,', {size}, '}}+'), 0)"


def clean_name(field_name: str) -> str:
    """Normalize a layout field name to capitalized words joined by '_', or null if it has none."""
    words = f"trim(regexp_replace({field_name}, {_NAME_SEPARATOR_PATTERN}, ' '))"
    return f"nullif(replace(initcap({words}), ' ', '_'), '')"


def shape(text: str) -> str:
    """Build a string's format mask: '9' for each run of digits, 'A' for each ASCII letter."""
    return f"regexp_replace(regexp_replace({text}, '[0-9]+', '9'), '[A-Za-z]', 'A')"
