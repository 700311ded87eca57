"""SQL expressions for parsing and formatting fixed-width numeric fields.

A field can be decoded in two ways. *Plain* decoding gives the value that the loader stores: braces
are removed, and the implied decimal point goes between the first `whole_digits` and the last
`scale` characters. *Signed* decoding gives the value that the sender intended as a zoned decimal,
whose last character may be an overpunch encoding both a digit and the sign.
"""

from __future__ import annotations

from claimdock.functions.text import trim_whitespace

# Trailing overpunch characters of a zoned decimal, encoding the sign and the digits 0 to 9.
_POSITIVE_OVERPUNCH_CHARS = "{ABCDEFGHI"
_NEGATIVE_OVERPUNCH_CHARS = "}JKLMNOPQR"
_DIGITS = "0123456789"

# Any integer with this many digits fits in 64 bits.
MAX_SAFE_DIGITS = 18

_BLANK_OR_DIGITS_PATTERN = rf"r'\A[0-9]{{0,{MAX_SAFE_DIGITS}}}\z'"
_INTEGER_PATTERN = r"r'\A[+-]?[0-9]+\z'"
_DECIMAL_PATTERN = r"r'\A[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z'"
_ZONED_PATTERN = rf"r'\A([+-]?[0-9]+|[0-9]*[{_POSITIVE_OVERPUNCH_CHARS}{_NEGATIVE_OVERPUNCH_CHARS}])\z'"


def _remove_braces(text: str) -> str:
    return f"replace(replace({text}, '{{'), '}}')"


def _insert_decimal_point(text: str, whole_digits: int | str, scale: int | str) -> str:
    # With a scale of 0 the substring position is 0, which selects the entire string again.
    return _remove_braces(
        f"concat(left({text}, {whole_digits}), '.', substring({text}, -{scale}))"
    )


def parse_plain_integer(text: str) -> str:
    """Parse a field as a bigint. It must be blank or pass `is_valid_plain_number`."""
    return f"if({text} = '', null, try_cast({_remove_braces(text)} as bigint))"


def parse_plain_float(text: str, whole_digits: int | str, scale: int | str) -> str:
    """Parse a field as a 32-bit float. It must be blank or pass `is_valid_plain_number`."""
    number = f"try_cast({_insert_decimal_point(text, whole_digits, scale)} as double)"
    return f"if({text} = '', null, cast({number} as float))"


def decode_plain_number(text: str, whole_digits: str, scale: str) -> str:
    """Decode a plain number to an exact string, or null if it is invalid.

    `whole_digits` is null for bigint fields. The patterns are stricter than Spark's casts, which
    also accept '12.3D' or 'NaN'.
    """
    integer = trim_whitespace(_remove_braces(text))
    decimal = trim_whitespace(_insert_decimal_point(text, whole_digits, scale))
    return (
        f"case when {whole_digits} is not null then if({decimal} rlike {_DECIMAL_PATTERN}, {decimal}, null) "
        f"when {integer} rlike {_INTEGER_PATTERN} then cast(try_cast({integer} as bigint) as string) end"
    )


def is_valid_plain_number(text: str, whole_digits: str, scale: str) -> str:
    """Check whether a numeric field is blank or a valid plain number."""
    decoded = decode_plain_number(text, whole_digits, scale)
    return f"({text} rlike {_BLANK_OR_DIGITS_PATTERN} or {decoded} is not null)"


def decode_signed_number(text: str, scale: int | str) -> str:
    """Decode a zoned decimal to an exact string with a decimal point, or null if it is invalid."""
    overpunch_chars = _POSITIVE_OVERPUNCH_CHARS + _NEGATIVE_OVERPUNCH_CHARS
    unsigned = f"translate({text}, '{overpunch_chars}+-', '{_DIGITS * 2}')"
    digits = f"concat(repeat('0', {scale}), {unsigned})"
    is_negative = f"startswith({text}, '-') or contains('{_NEGATIVE_OVERPUNCH_CHARS}', right({text}, 1))"
    number = (
        f"concat(if({is_negative}, '-', ''), left({digits}, length({unsigned})), '.', "
        f"right({digits}, {scale}))"
    )
    return f"if({text} rlike {_ZONED_PATTERN}, {number}, null)"


def parse_signed_integer(text: str) -> str:
    """Parse a zoned decimal as a bigint, returning null if it is invalid or overflows."""
    return f"try_cast(replace({decode_signed_number(text, 0)}, '.') as bigint)"


def _decode_overpunch(text: str) -> str:
    """Convert a zoned decimal to digits with an optional leading sign, or null if it is blank."""
    last_char = f"substring({text}, -1)"
    sign = f"if(contains('{_NEGATIVE_OVERPUNCH_CHARS}', {last_char}), '-', '')"
    digits = f"translate({text}, '{_POSITIVE_OVERPUNCH_CHARS + _NEGATIVE_OVERPUNCH_CHARS}', '{_DIGITS * 2}')"
    return f"case when {last_char} > '9' then concat({sign}, {digits}) when {text} != '' then {text} end"


def parse_zoned_integer(text: str) -> str:
    """Parse a field as a bigint, assuming it has already passed `is_valid_zoned_number`."""
    return f"try_cast({_decode_overpunch(text)} as bigint)"


def parse_zoned_decimal(text: str, scale: int, data_type: str) -> str:
    """Parse a field as an exact decimal, assuming it has already passed `is_valid_zoned_number`."""
    return f"try_cast(concat({_decode_overpunch(text)}, 'E-{scale}') as {data_type})"


def is_valid_zoned_number(text: str, whole_digits: str) -> str:
    """Check whether a numeric field is blank or a zoned decimal that fits its column type."""
    is_valid = f"if({whole_digits} is null, {parse_signed_integer(text)} is not null, {text} rlike {_ZONED_PATTERN})"
    return f"({text} = '' or {is_valid})"


def normalize_number(number: str) -> str:
    """Strip redundant signs and zeros so that equal numbers compare equal as strings."""
    rewrites = (
        (r"\A(?:\+|(-))?0*([0-9]*)\.?([0-9]*?)0*\z", "$1$2.$3"),
        (r"\A(-?)\.", r"$1\0."),
        (r"\A-(?=0\.\z)|\.\z", ""),
    )
    for pattern, replacement in rewrites:
        number = f"regexp_replace({number}, r'{pattern}', r'{replacement}')"
    return number


def is_finite(value: str) -> str:
    """Check that a value is neither infinite nor NaN, which Spark orders above every number."""
    return f"(abs({value}) < double('infinity'))"


def scale_to_integer(value: str, scale: int | str) -> str:
    """Multiply a float by 10^scale and round half away from zero.

    Returns null if the result does not fit in a bigint. The product of a 32-bit float and a power
    of ten up to 10^12 is exact in a double.
    """
    scaled = f"cast({value} as double) * pow(10, {scale})"
    return f"try_cast({scaled} + signum({value}) * 0.5d as bigint)"


def zero_pad(integer: str, width: int | str) -> str:
    """Zero-pad an integer to `width`, keeping any minus sign first; return null if too long."""
    text = f"cast({integer} as string)"
    return (
        f"case when length({text}) > {width} then null "
        f"when {integer} < 0 then concat('-', lpad(substring({text}, 2), {width} - 1, '0')) "
        f"else lpad({text}, {width}, '0') end"
    )


def encode_overpunch(integer: str, width: int | str) -> str:
    """Pad like `zero_pad`, but encode a minus sign as an overpunch on the last digit."""
    digits = f"replace(cast({integer} as string), '-')"
    overpunch = (
        f"translate(right({digits}, 1), '{_DIGITS}', '{_NEGATIVE_OVERPUNCH_CHARS}')"
    )
    signed = f"if({integer} < 0, left({digits}, length({digits}) - 1) || {overpunch}, {digits})"
    return f"if(length({digits}) > {width}, null, lpad({signed}, {width}, '0'))"
