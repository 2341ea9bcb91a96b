"""Column policies: which token group and template protect a column, and how it is normalized."""

from __future__ import annotations

from dataclasses import dataclass

from vaultline.functions.normalize import DEFAULT_WIDTH


@dataclass(frozen=True)
class ColumnPolicy:
    """How one sensitive column is tokenized.

    ``column`` names the clear (or token) column, ``tokengroup`` and ``tokentemplate`` are
    the opaque labels the vault keys tokens by, and ``dtype`` picks the normalization rule
    ('int' strips and deletes '-' and '.0'; 'str' strips and pads or cuts to ``width``).
    """

    column: str
    tokengroup: str
    tokentemplate: str
    dtype: str
    width: int = DEFAULT_WIDTH

    def __post_init__(self) -> None:
        if self.dtype not in ("int", "str"):
            raise ValueError(f"unknown dtype {self.dtype!r} for column {self.column!r}")

    def on(self, column: str) -> "ColumnPolicy":
        """The same policy applied to another column name."""
        return ColumnPolicy(column, self.tokengroup, self.tokentemplate, self.dtype, self.width)


# The two identifiers the party tables carry: a nine-digit national id and a licence number.
NATIONAL_ID = ColumnPolicy("national_id", "PX10", "DIGITS9", "int")
LICENCE = ColumnPolicy("licence", "PX20", "ALNUM20", "str")
PERSON_POLICIES = (NATIONAL_ID, LICENCE)

# The tokenized table names its token columns after the clear ones.
TOKEN_POLICIES = (NATIONAL_ID.on("national_id_token"), LICENCE.on("licence_token"))
