"""Stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_layout(hex32: Column) -> Column:
    """Format 32 hex characters as 8-4-4-4-12 groups."""
    return F.concat_ws(
        "-",
        hex32.substr(1, 8), hex32.substr(9, 4), hex32.substr(13, 4), hex32.substr(17, 4), hex32.substr(21, 12),
    )


def surrogate_key(source: Column | str, position: Column | str) -> Column:
    """A UUID-shaped key derived from a source name and a row position.

    The same source and position always give the same key, so a reload after
    a crash reproduces the keys instead of minting duplicates; identical rows
    at different positions still get different keys.
    """
    source = F.lit(source) if isinstance(source, str) else source
    position = F.col(position) if isinstance(position, str) else position
    digest = F.md5(F.concat_ws("\u0000", source, position.cast("string")))
    return uuid_layout(digest)


def random_key() -> Column:
    """A random UUID per row, for loads that want fresh keys on every run.

    Unlike ``surrogate_key`` a reload after a crash mints new keys for the
    same lines, so use it only where duplicates on retry are acceptable.
    """
    return F.expr("uuid()")
