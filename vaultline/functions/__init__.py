"""Column-level functions: normalization, charsets, token minting and service messages."""
