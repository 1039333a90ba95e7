"""Column expressions for text: edge stripping, payload decoding, report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as edge white space: space, tab, carriage return, line feed.
EDGE_WHITESPACE = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str, chars: str = EDGE_WHITESPACE) -> Column:
    """Remove the given characters from both ends (``trim`` alone keeps CR and LF)."""
    return F.btrim(_col(c), F.lit(chars))


def strip_trailing(c: Column | str, chars: str = EDGE_WHITESPACE) -> Column:
    """Remove the given characters from the end only."""
    return F.rtrim(_col(c), F.lit(chars))


def payload_text(c: Column | str) -> Column:
    """Payload bytes viewed as text; pair with ``payload_is_utf8`` before trusting it."""
    return _col(c).cast("string")


def payload_is_utf8(c: Column | str) -> Column:
    """True when the payload bytes are a valid UTF-8 sequence."""
    return F.is_valid_utf8(_col(c).cast("string"))


def payload_text_lenient(c: Column | str) -> Column:
    """Decode UTF-8, dropping bytes that are not part of a valid sequence.

    Repairing a string puts U+FFFD in place of invalid bytes. Those that the
    payload really holds are escaped before and restored afterwards.
    """
    raw = _col(c).cast("string")
    escaped = F.replace(F.replace(raw, F.lit("\x1a"), F.lit("\x1a0")), F.lit("\ufffd"), F.lit("\x1a1"))
    dropped = F.replace(F.make_valid_utf8(escaped), F.lit("\ufffd"), F.lit(""))
    restored = F.replace(F.replace(dropped, F.lit("\x1a1"), F.lit("\ufffd")), F.lit("\x1a0"), F.lit("\x1a"))
    return F.when(F.is_valid_utf8(raw), raw).otherwise(restored)


def py_str_literal(c: Column | str) -> Column:
    """Render a string the way Python's ``repr`` shows it.

    Single quotes unless the text contains a single quote and no double
    quote; backslash, tab, CR, LF and the other ASCII control characters are
    escaped. Non-ASCII characters are kept as they are.
    """
    s = _col(c)
    esc = F.replace(s, F.lit("\\"), F.lit("\\\\"))
    for raw, shown in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        esc = F.replace(esc, F.lit(raw), F.lit(shown))
    # Other ASCII control characters (0x00-0x1f and 0x7f) print as \xNN.
    controls = [code for code in [*range(0x20), 0x7F] if chr(code) not in "\t\n\r"]
    esc = F.when(~s.rlike("[\\x00-\\x1f\\x7f]"), esc).otherwise(_escape_controls(esc, controls))
    use_double = (F.instr(s, "'") > 0) & (F.instr(s, '"') == 0)
    single = F.concat(F.lit("'"), F.replace(esc, F.lit("'"), F.lit("\\'")), F.lit("'"))
    double = F.concat(F.lit('"'), esc, F.lit('"'))
    return F.when(use_double, double).otherwise(single)


def _escape_controls(text: Column, codes: list[int]) -> Column:
    for code in codes:
        text = F.replace(text, F.lit(chr(code)), F.lit(f"\\x{code:02x}"))
    return text


def shortest_decimal(c: Column | str) -> Column:
    """The shortest decimal that reads back as the same double, with a digit after the point and no exponent.

    Casting to text may print a digit too many and uses exponents from ten millions on.
    Up to 17 digits after the point are tried; smaller numbers that need more keep the
    form of the cast.
    """
    value = _col(c)
    found = F.when(F.lit(False), "")
    for digits in range(1, 18):
        found = found.when(F.round(value, digits) == value, F.format_string(f"%.{digits}f", value))
    return found.otherwise(value.cast("string"))


def format_pair(key: Column | str, value: Column | str) -> Column:
    """A (text, number) pair as Python prints the tuple, e.g. ``('Marco', 31)``."""
    return F.concat(F.lit("("), py_str_literal(key), F.lit(", "), _col(value).cast("string"), F.lit(")"))


def join_fields(*parts: Column | str, sep: str = ", ") -> Column:
    """Join columns as text with a separator (NULLs are skipped)."""
    return F.concat_ws(sep, *[_col(p).cast("string") for p in parts])
