"""An explicit number of tasks for CPU-heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame

FEED_TASKS_CONF = "spark.scantrail.feedTasks"


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows out to as many tasks as ``spark.scantrail.feedTasks`` says.

    Set it where feeds land as files of a single row group, each of which one
    task would read and classify alone. Without the setting, the scan's own
    tasks do the work and nothing is shuffled.
    """
    tasks = df.sparkSession.conf.get(FEED_TASKS_CONF, None)
    return df.repartition(int(tasks)) if tasks else df
