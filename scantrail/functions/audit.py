"""Audit columns that make every modelled row traceable to the run that wrote it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scantrail.config import BuildConfig

AUDIT_COLUMNS = ("loaded_at", "updated_by", "model_path", "invocation_id")


def audit_columns(df: DataFrame, layer: str, model: str, cfg: BuildConfig) -> DataFrame:
    """Append build time, updater, model path and run id.

    The build time is the run's ``as_of``, not the wall clock, so a rebuild
    with the same config writes identical rows.
    """
    return df.withColumns(
        {
            "loaded_at": F.lit(cfg.as_of).cast("timestamp"),
            "updated_by": F.lit(cfg.updated_by),
            "model_path": F.lit(f"dwh:{layer}:{model}"),
            "invocation_id": F.lit(cfg.run_id),
        }
    )
