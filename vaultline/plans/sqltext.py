"""Shared SQL fragments for the SQL statements that test each job (DuckDB dialect).

These statements restate each job's result in plain SQL over the same tables, so
tests can compare the Spark plan against an independent formulation.
"""

from __future__ import annotations

from vaultline.functions.normalize import WHITESPACE
from vaultline.functions.tokens import _pads

# The minting key that the statements assume; it is public, so it must never guard real values.
COMPARISON_KEY = "vaultline-development-key"

WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def norm_int(x: str) -> str:
    return f"nullif(replace(replace({strip(x)}, '-', ''), '.0', ''), '')"


def norm_str(x: str, width: int = 20) -> str:
    return f"(CASE WHEN {strip(x)} <> '' THEN rpad({strip(x)}, {width}, ' ') END)"


def _field(x: str) -> str:
    return f"CAST(octet_length(encode({x})) AS VARCHAR) || ':' || {x}"


def mint(g: str, t: str, v: str, key: str, attempt: int = 0) -> str:
    ipad, opad = _pads(key.encode("utf-8"))
    msg = " || ".join([_field(g), _field(t), _field(v), f"'{len(str(attempt))}:{attempt}'"])
    inner = f"unhex(sha256(unhex('{ipad.hex()}') || encode({msg})))"
    outer = f"unhex(sha256(unhex('{opad.hex()}') || {inner}))"
    return f"substr(to_base64({outer}), 1, 20)"


def rtrim_sp(x: str) -> str:
    return f"rtrim({x}, ' ')"
