"""Keyed upsert: an incoming row replaces the stored row of its key.

Replaying a batch converges: the batch is reduced to one winner per key
first, so repeats within it (in any order) and a second application both
leave the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from scantrail.functions.dedup import latest_per_key


def merge_upsert(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """The target with each batch winner replacing the stored row of its key.

    Stored rows whose key is absent from the batch stay; new keys are added.
    Columns present on one side only are kept, null on the other side.
    """
    winners = latest_per_key(batch, keys, order_by)
    if target is None:
        return winners
    kept = target.join(winners.select(*keys), list(keys), "left_anti")
    return kept.unionByName(winners, allowMissingColumns=True)
