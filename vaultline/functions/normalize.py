"""Column expressions that turn raw identifiers into the exact text a token is minted for.

Every function here returns a ``Column`` built from Spark's built-in functions, so the
work stays inside whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's ``str.strip()`` removes: U+0009-000D, U+001C-0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
# Spark's ``trim`` only removes spaces, so identifiers are stripped with this set.
WHITESPACE = "".join(
    [chr(c) for c in range(0x09, 0x0E)]
    + [chr(c) for c in range(0x1C, 0x21)]
    + [chr(0x85), chr(0xA0), chr(0x1680)]
    + [chr(c) for c in range(0x2000, 0x200B)]
    + [chr(0x2028), chr(0x2029), chr(0x202F), chr(0x205F), chr(0x3000)]
)

DEFAULT_WIDTH = 20


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove Unicode whitespace from both ends (the ``str.strip`` set, not only spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_digits(c: Column | str) -> Column:
    """Delete every '-' and then every '.0', anywhere in the text ('10.05' becomes '105')."""
    return F.replace(F.replace(_col(c), F.lit("-"), F.lit("")), F.lit(".0"), F.lit(""))


def fixed_width(c: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Right-pad with spaces to ``width`` characters and cut anything longer."""
    return F.rpad(_col(c), width, " ")


def normalize_value(c: Column | str, dtype: str, width: int = DEFAULT_WIDTH) -> Column:
    """Normalize one raw identifier by its policy type.

    ``int``: strip, delete '-', then '.0'.  ``str``: strip, then pad or cut to ``width``.
    Any other type is stripped only.  Null, or empty after normalizing, gives null, so
    blank values never reach the vault or a token service.
    """
    stripped = strip_whitespace(c)
    if dtype == "int":
        out = normalize_digits(stripped)
    elif dtype == "str":
        out = F.when(stripped != F.lit(""), fixed_width(stripped, width))
    else:
        out = stripped
    return F.nullif(out, F.lit(""))


def normalize_by_dtype(c: Column | str, dtype: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """``normalize_value`` where the policy type is itself a column (for per-feed policies)."""
    d = _col(dtype)
    return (
        F.when(d == F.lit("int"), normalize_value(c, "int", width))
        .when(d == F.lit("str"), normalize_value(c, "str", width))
        .otherwise(normalize_value(c, "other", width))
    )


def token_to_string(c: Column | str, source_type: str = "string") -> Column:
    """Render a token column as text.

    Numeric token columns (a float column holding integral tokens, say) are written as
    integral digits rather than ``1.23456789E8``; text columns pass through unchanged.
    """
    col = _col(c)
    if source_type in ("float", "double") or source_type.startswith("decimal"):
        return col.cast("decimal(38,0)").cast("string")
    return col.cast("string")


def has_unwritable(c: Column | str) -> Column:
    """True when a field holds the export separator (\\x01), CR or LF."""
    return F.coalesce(_col(c).rlike("[\\x01\\r\\n]"), F.lit(False))


def rtrim_spaces(c: Column | str) -> Column:
    """Remove trailing U+0020 padding only (vault tokens are stored padded)."""
    return F.rtrim(_col(c))
