"""Parquet tables under one warehouse root.

Layout: ``<root>/<table>/`` with Hive-style partition directories. Writes go
through Spark's own commit protocol:

- a full build replaces a table whole;
- an incremental write replaces only the partitions present in the new
  rows (dynamic partition overwrite), and a partition that must end with
  no rows is cleared by a static ``INSERT OVERWRITE ... PARTITION`` with an
  empty query, which is how Spark SQL empties a partition;
- a dynamic partition overwrite may read the table that it rewrites, since
  Spark replaces the partitions only once every task has ended. Where rows are
  read again afterwards, they are first staged in ``<root>/_staging/`` (a
  written copy that cuts the lineage).

The warehouse root comes from the caller; ``warehouse_root`` derives one
from the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
# Ids and hashes are most of what tables hold; this takes about half their space.
COMPRESSION = "zstd"
# Folder of the columns of tables without rows.
EMPTY = "_empty"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder: ``spark.checkpoint.dir``, or
    the folder the context was given with ``setCheckpointDir``. A local session
    with neither gets a folder of its own; a cluster session is refused."""
    value = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        value = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(value)
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def use_shared_checkpoints(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint()`` at the session's shared folder.

    The context's checkpoint folder is only set from ``spark.checkpoint.dir``
    when the context starts; a folder named later in the session is applied
    here, before the first checkpoint.
    """
    folder = shared_dir(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def warehouse_root(spark: SparkSession, name: str | None = None) -> str:
    """A fresh warehouse folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/scantrail/{name or uuid.uuid4().hex}"


def _literal(value) -> str:
    if isinstance(value, (dt.date, dt.datetime)):
        return f"'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def layout(
    df: DataFrame,
    partition_by: Sequence[str] | None,
    sort_within: Sequence[str] | None,
    rearrange: bool = True,
    complete: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Arrange rows for a partitioned write.

    The ``rebalance`` hint shuffles rows by the partition columns and lets
    adaptive execution size the write tasks from runtime statistics: small
    days are coalesced so a day lands in a few files instead of one per
    task, and a day holding a third of all rows is split across several
    tasks instead of one. Rows are then sorted within each task so files are
    clustered for min/max skipping. Without ``rearrange`` they are only sorted.
    ``complete`` adds columns to rows that have been shuffled, so that these needn't be;
    they are also sorted before it, unless it makes a column that they are sorted by.
    """
    complete = complete or (lambda rows: rows)
    if not partition_by:
        df = complete(df)
        return df.sortWithinPartitions(*sort_within) if sort_within else df
    keys = list(partition_by) + list(sort_within or [])
    rows = df.hint("rebalance", *partition_by) if rearrange else df
    if set(keys) <= set(rows.columns):
        return complete(rows.sortWithinPartitions(*keys))
    return complete(rows).sortWithinPartitions(*keys)


class TableStore:
    """Read and write the warehouse's Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._staged: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str, merge_schema: bool = False) -> DataFrame:
        """A stored table; one without any rows has the columns it was written with."""
        reader = self.spark.read
        if merge_schema:
            reader = reader.option("mergeSchema", "true")
        return reader.parquet(self.path(name) if self.exists(name) else self.path(f"{EMPTY}/{name}"))

    def _keep_columns(self, name: str, schema: T.StructType) -> None:
        """Partitioned tables have no files, and so no columns, when they have no
        rows; store the columns beside them."""
        if not self.exists(name):
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.path(f"{EMPTY}/{name}"))

    def read_or_empty(self, name: str, schema: T.StructType, merge_schema: bool = False) -> DataFrame:
        if self.exists(name):
            return self.read(name, merge_schema=merge_schema)
        return self.spark.createDataFrame([], schema).limit(0)  # known to be empty, so that no task reads it

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] | None = None,
        sort_within: Sequence[str] | None = None,
        rearrange: bool = True,
        complete: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Replace the whole table. Rows that come from a table of the same partitions
        needn't be shuffled again: they are written as they lie with ``rearrange=False``. ``complete`` is that of ``layout``."""
        rows = layout(df, partition_by, sort_within, rearrange, complete)
        writer = rows.write.mode("overwrite").options(partitionOverwriteMode="static", compression=COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        if partition_by:
            self._keep_columns(name, rows.schema)

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a staging folder and return it read back."""
        path = f"{self.root}/_staging/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        self._staged.append(path)
        return self.spark.read.parquet(path)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_col: str,
        partitions: Iterable,
        sort_within: Sequence[str] | None = None,
        filled: Iterable | None = None,
        rearrange: bool = True,
        complete: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Replace exactly ``partitions`` of a partitioned table.

        Partitions that receive rows are overwritten by a dynamic partition
        overwrite; listed partitions that receive none are emptied. Other
        partitions are untouched. ``filled`` names those that receive rows, if the
        caller knows; else they are looked up first. ``rearrange`` and ``complete`` are
        those of ``write``.
        """
        partitions = list(partitions)
        if not partitions:
            return
        rows = df.filter(F.col(partition_col).isin(*partitions))
        if not self.exists(name):
            self.write(name, rows, partition_by=[partition_col], sort_within=sort_within, complete=complete)
            return
        if filled is None:
            filled = [r[0] for r in rows.select(partition_col).distinct().collect()]
        filled = set(filled)
        layout(rows, [partition_col], sort_within, rearrange, complete).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(partition_col).parquet(self.path(name), compression=COMPRESSION)
        emptied = [p for p in partitions if p not in filled]
        if emptied:
            self.clear_partitions(name, partition_col, emptied)

    def clear_partitions(self, name: str, partition_col: str, partitions: Iterable) -> None:
        """Empty partitions with Spark SQL's static ``INSERT OVERWRITE``.

        The table is registered under a throwaway catalog name as an
        external table over its folder, so dropping the name keeps the files.
        """
        schema = self.read(name, merge_schema=True).schema
        data_fields = [f for f in schema.fields if f.name != partition_col]
        part_field = schema[partition_col]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_fields)
        table = f"scantrail_clear_{uuid.uuid4().hex}"
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in data_fields)
        self.spark.sql(
            f"CREATE TABLE {table} ({ddl}, `{partition_col}` {part_field.dataType.simpleString()}) "
            f"USING parquet PARTITIONED BY (`{partition_col}`) LOCATION '{self.path(name)}'"
        )
        try:
            for value in partitions:
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {table} PARTITION (`{partition_col}` = {_literal(value)}) "
                    f"SELECT {nulls} FROM range(0)"
                )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self._keep_columns(name, schema)

    def cleanup(self) -> None:
        """Remove the staging folders this store wrote during this run."""
        if not self._staged:
            return
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self._staged:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
        self._staged = []


CURSOR_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("cursor", T.LongType()),
        T.StructField("rows_read", T.LongType()),
    ]
)


class CursorStore:
    """Extraction state: one row per committed load, appended after its rows."""

    def __init__(self, store: TableStore, name: str = "_feed_cursor"):
        self.store = store
        self.name = name

    def latest(self) -> tuple[int, int]:
        """(last load id, cursor); (0, 0) before the first load."""
        if not self.store.exists(self.name):
            return 0, 0
        row = self.store.read(self.name).agg(F.max_by(F.struct("load_id", "cursor"), "load_id").alias("s")).first()
        if row is None or row.s is None:
            return 0, 0
        return int(row.s.load_id), int(row.s.cursor)

    def commit(self, load_id: int, cursor: int, rows_read: int) -> None:
        df = self.store.spark.createDataFrame([(load_id, cursor, rows_read)], CURSOR_SCHEMA)
        self.store.append(self.name, df.coalesce(1))
