"""Decoding raw line bytes as UTF-8 or Windows-1252 without leaving the JVM.

Spark 4 rejects the Windows-1252 charset name unless a legacy session flag is set, so a
Windows-1252 line is decoded as ISO-8859-1 and its 32 code points U+0080..U+009F are
translated to the characters Windows-1252 assigns to bytes 0x80..0x9F.  The five bytes
Windows-1252 leaves undefined keep their ISO-8859-1 code point, so re-encoding the text
gives the original bytes back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_C1 = "".join(chr(b) for b in range(0x80, 0xA0))
# Built from Python's own codec table rather than written out by hand.
_CP1252_C1 = "".join(bytes([b]).decode("cp1252", errors="ignore") or chr(b) for b in range(0x80, 0xA0))


def is_valid_utf8(raw: Column | str) -> Column:
    return F.is_valid_utf8(F.col(raw) if isinstance(raw, str) else raw)


def has_non_ascii(raw: Column | str) -> Column:
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.decode(c, "ISO-8859-1").rlike("[^\\x00-\\x7F]")


def decode_cp1252(raw: Column | str) -> Column:
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.translate(F.decode(c, "ISO-8859-1"), _C1, _CP1252_C1)


def decode_utf8(raw: Column | str) -> Column:
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.decode(c, "UTF-8")


def decode_as(raw: Column | str, encoding: Column | str) -> Column:
    """Decode by a per-row encoding label: 'ascii' or 'utf-8' as UTF-8, else Windows-1252."""
    enc = F.col(encoding) if isinstance(encoding, str) else encoding
    return F.when(enc.isin("ascii", "utf-8"), decode_utf8(raw)).otherwise(decode_cp1252(raw))


def encode_cp1252(text: Column | str) -> Column:
    """Inverse of ``decode_cp1252`` for text that came from it."""
    c = F.col(text) if isinstance(text, str) else text
    return F.encode(F.translate(c, _CP1252_C1, _C1), "ISO-8859-1")
