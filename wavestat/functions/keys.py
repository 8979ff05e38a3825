"""Stable surrogate keys and order-free row hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavestat.functions.text import col_of

# Special members of every dimension.
UNKNOWN_KEY = -1  # lookup failed
NOT_INFORMED_KEY = -2  # the source left the field blank

# Keys are hashes reduced modulo 2^63 - 1, so they lie in [0, 2^63 - 2] and never
# equal a special member.
KEY_MODULUS = (1 << 63) - 1


def encode_nullable(c) -> Column:
    """Text encoding in which NULL differs from every value, including ''."""
    c = col_of(c).cast("string")
    return F.coalesce(F.concat(F.lit("v"), c), F.lit("n"))


def surrogate_key(*parts) -> Column:
    """Non-negative BIGINT that depends only on the natural key parts."""
    hashed = F.xxhash64(*[encode_nullable(p) for p in parts])
    return F.pmod(hashed, F.lit(KEY_MODULUS))


def natural_key_text(*parts) -> Column:
    """Natural key parts joined with '|', for display."""
    return F.concat_ws("|", *[col_of(p).cast("string") for p in parts])


def row_hash(*columns) -> Column:
    """64-bit hash of a row that depends on column position and tells NULL from any value.

    Each value is preceded by its NULL flag in one chained hash, so a NULL is
    never confused with a value and swapping two columns changes the hash.
    """
    chained = []
    for c in columns:
        c = col_of(c)
        chained.extend([c.isNull(), c])
    return F.xxhash64(*chained)
