"""Deterministic token minting as a Spark column expression.

A new token is HMAC-SHA-256 (RFC 2104) over the length-prefixed group, template and
normalized value, written as the first 20 characters of its base64 form.  Spark has no
HMAC function, but HMAC is two nested hashes over key pads, and ``sha2`` over binary
computes both on the executors.  Equal inputs always mint equal tokens, so a retried task
or a restarted job mints the same token again; the ``attempt`` counter derives a fresh
candidate if a token ever collides with one already in the vault.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_LENGTH = 20
_BLOCK = 64  # SHA-256 block size in bytes


def _pads(key: bytes) -> tuple[bytes, bytes]:
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\x00")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def _field(c: Column) -> Column:
    # Length-prefixing keeps ('ab', 'c') and ('a', 'bc') apart.
    return F.concat(F.octet_length(c).cast("string"), F.lit(":"), c)


def mint_token(
    key: bytes | str,
    tokengroup: Column | str,
    tokentemplate: Column | str,
    value: Column | str,
    attempt: Column | int = 0,
) -> Column:
    """The token minted for ``value`` under a group and template, keyed by ``key``."""
    if isinstance(key, str):
        key = key.encode("utf-8")
    if not key:
        raise ValueError("a non-empty minting key is required")
    ipad, opad = _pads(key)
    cols = [F.col(c) if isinstance(c, str) else c for c in (tokengroup, tokentemplate, value)]
    att = F.lit(attempt) if isinstance(attempt, int) else attempt
    message = F.concat(*[_field(c) for c in cols], _field(att.cast("string")))
    inner = F.unhex(F.sha2(F.concat(F.lit(ipad), F.encode(message, "UTF-8")), 256))
    outer = F.unhex(F.sha2(F.concat(F.lit(opad), inner), 256))
    return F.substring(F.base64(outer), 1, TOKEN_LENGTH)


def mint_token_py(key: bytes | str, tokengroup: str, tokentemplate: str, value: str, attempt: int = 0) -> str:
    """Pure-Python twin of ``mint_token``, for clients that must agree with the vault."""
    import base64
    import hmac

    if isinstance(key, str):
        key = key.encode("utf-8")

    def field(s: str) -> bytes:
        b = s.encode("utf-8")
        return str(len(b)).encode() + b":" + b

    msg = field(tokengroup) + field(tokentemplate) + field(value) + field(str(attempt))
    digest = hmac.new(key, msg, hashlib.sha256).digest()
    return base64.b64encode(digest).decode("ascii")[:TOKEN_LENGTH]
