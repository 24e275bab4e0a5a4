"""Keep one row per key: the latest copy by an ordering.

Implemented as an aggregate (``max_by`` over a struct), not a window, so each
map task first reduces its own copies of a key before the shuffle. A key that
holds a third of all rows then costs one row per map partition in the
exchange instead of landing whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(column: str) -> Column:
    """The column of exactly this name, dots and backticks included."""
    return F.col("`" + column.replace("`", "``") + "`")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by`` tuple.

    ``order_by`` is compared lexicographically; null sorts lowest in each
    position. Callers pass enough columns to make the winner deterministic;
    a final tie between fully equal orderings means the rows are copies.
    """
    keys = list(keys)
    if {c for c in df.columns if c not in keys} <= {c for c in order_by if isinstance(c, str)}:
        # The ordering holds the whole row: carry it once.
        winners = df.groupBy(*map(named, keys)).agg(F.max(F.struct(*map(named, order_by))).alias("_w"))
        return winners.select(*[named(c) if c in keys else F.col("_w").getField(c).alias(c) for c in df.columns])
    order = F.struct(*[(named(c) if isinstance(c, str) else c).alias(f"_o{i}") for i, c in enumerate(order_by)])
    value = F.struct(*[named(c) for c in df.columns if c not in keys])
    winners = df.groupBy(*map(named, keys)).agg(F.max_by(value, order).alias("_w"))
    return winners.select(*[named(c) if c in keys else F.col("_w").getField(c).alias(c) for c in df.columns])


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*map(named, keys)).alias("_key")


def split_by_key(df: DataFrame, keys: Sequence[str], hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose key has a hash (``_key``) in ``hashes``, and all others. The hashes are
    broadcast, so that no row is shuffled."""
    hashed = df.select(*map(named, df.columns), key_hash(keys))
    inside, outside = (hashed.join(F.broadcast(hashes), "_key", how) for how in ("left_semi", "left_anti"))
    return inside.drop("_key"), outside.drop("_key")


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hashes (``_key``) of the keys that more than one row has."""
    return df.groupBy(key_hash(keys)).count().where("count > 1").select("_key")


def latest_of_repeats(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], repeated: DataFrame
) -> DataFrame:
    """``latest_per_key`` where only few keys repeat: only their rows are grouped, and all
    others pass without a shuffle. ``repeated`` comes from ``repeated_keys``; it is
    broadcast, so the caller bounds it. Keys of equal hash are grouped, not mixed up."""
    copies, single = split_by_key(df, keys, repeated)
    return single.unionByName(latest_per_key(copies, keys, order_by))
