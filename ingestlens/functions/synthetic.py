"""Deterministic pseudorandom values derived from a seed and a row ID.

Unlike `rand()` and `uuid()`, they are stable across repartitioning and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    lit,
    lower,
    lpad,
    pmod,
    xxhash64,
)

from ingestlens.schemas import EMAIL_SUFFIX, NAME_PREFIX


def user_name(row_id: Column) -> Column:
    """Build a user name from a row ID."""
    return concat(lit(NAME_PREFIX), row_id.cast("string"))


def user_email(name: Column) -> Column:
    """Build an email address from a user name."""
    return concat(name, lit(EMAIL_SUFFIX))


def uniform_int(row_id: Column, values: range, seed: int, salt: str) -> Column:
    """Sample uniformly from consecutive integers. Different salts give independent samples."""
    return (
        pmod(_seeded_hash(row_id, seed, salt), lit(len(values))) + values.start
    ).cast("int")


def uniform_choice(
    row_id: Column, values: Sequence[str], seed: int, salt: str
) -> Column:
    """Sample one of `values` uniformly."""
    return get(lit(list(values)), uniform_int(row_id, range(len(values)), seed, salt))


def random_token(row_id: Column, seed: int) -> Column:
    """Generate a deterministic lowercase version 4 UUID.

    Tokens are unique per row ID: xxHash64 is a bijection on 64-bit integers, and the token
    includes all 16 hex digits of the first hash.
    """
    unique_hex, filler_hex = (
        lpad(F.hex(_seeded_hash(row_id, seed, salt)), 16, "0")
        for salt in ("token", "filler")
    )
    groups = (
        unique_hex.substr(1, 8),
        unique_hex.substr(9, 4),
        concat(lit("4"), filler_hex.substr(1, 3)),
        concat(
            uniform_choice(row_id, "89ab", seed, "variant"), filler_hex.substr(4, 3)
        ),
        concat(unique_hex.substr(13, 4), filler_hex.substr(7, 8)),
    )
    return lower(concat_ws("-", *groups))


def _seeded_hash(row_id: Column, seed: int, salt: str) -> Column:
    return xxhash64(lit(f"{seed}:{salt}"), row_id.cast("bigint"))
