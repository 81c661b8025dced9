"""A small table store on shared storage with safe replacement.

Each table lives under ``<root>/<name>/``. A write goes to a fresh version
directory; only after Spark has committed it does the store repoint the table
to that version by atomically renaming a one-line pointer file. A failed or
interrupted write therefore leaves the previous version readable, and a rerun
simply writes another version. Old versions are left in place for readers that
are still scanning them; their clean-up is a retention decision of the operator.

The root comes from the caller, or from the session's ``spark.checkpoint.dir``,
the folder the cluster shares between driver and executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trip_analytics.functions import whole_seconds

_POINTER = "_CURRENT"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode, where no such folder is configured, a fresh temporary folder
    is created and set as the session's checkpoint folder. On a cluster the
    setting is required, since a machine-local folder is not visible to
    executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="trip-analytics-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and return it with a one-step lineage.

    Iterative jobs call this so their plans stay the same size every step, and
    a lost executor re-reads the checkpoint instead of replaying the iterations.
    The rows are cached while the checkpoint is written, so they are computed once.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


class _Fs:
    """Thin access to the Hadoop file system that Spark itself writes through."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._gateway = spark.sparkContext._gateway
        self._path = jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return self.fs.exists(self.path(p))

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return reader.readLine() or ""
        finally:
            stream.close()

    def write_text(self, p: str, text: str) -> None:
        out = self.fs.create(self.path(p), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def replace(self, src: str, dst: str) -> None:
        """Move src over dst in one step, so that a reader finds either the old or the new one."""
        hadoop = self._jvm.org.apache.hadoop.fs
        overwrite = self._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
        overwrite[0] = getattr(hadoop, "Options$Rename").OVERWRITE
        context = hadoop.FileContext.getFileContext(self.path(dst).toUri(), self.fs.getConf())
        context.rename(self.path(src), self.path(dst), overwrite)


class TableStore:
    """Named Parquet tables under one root folder, replaced version by version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark, self.root)

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_location(self, name: str) -> str | None:
        pointer = f"{self.table_dir(name)}/{_POINTER}"
        if not self._fs.exists(pointer):
            return None
        return f"{self.table_dir(name)}/{self._fs.read_text(pointer).strip()}"

    def exists(self, name: str) -> bool:
        return self.current_location(name) is not None

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new version of ``name`` and publish it; returns its folder."""
        version = f"v-{uuid.uuid4().hex}"
        location = f"{self.table_dir(name)}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
        staged = f"{self.table_dir(name)}/.{version}.pointer"
        self._fs.write_text(staged, version)
        self._fs.replace(staged, f"{self.table_dir(name)}/{_POINTER}")
        return location

    def read(self, name: str, schema=None) -> DataFrame:
        """The current version of ``name``, optionally read with a declared schema."""
        location = self.current_location(name)
        if location is None:
            raise LookupError(f"table {name!r} has not been published under {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(location)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark writes through."""
    return _Fs(spark, path).exists(path)


#: Bytes of input for each range of an ordered table. A range is sorted by one task, where rows take
#: 20 times the space that they have in compressed files or more.
RANGE_BYTES = 16 << 20
#: Rows of each range at most, more or less. Files of ordered or repeated rows can be far smaller than their rows.
RANGE_ROWS = 500_000


def ranges_for(df: DataFrame, range_bytes: int | None = None) -> int:
    """How many ranges to write ``df`` in, from the size of the files that it reads, so that files stay alike as data grows.

    Small data gets a range for each core instead, down to a megabyte. Rows that come from no file count as none.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    files = [leaf for leaf in map(leaves.apply, range(leaves.size())) if leaf.nodeName() == "LogicalRelation"]
    size = sum(leaf.stats().sizeInBytes() for leaf in files)
    return max(1, -(-size // (range_bytes or RANGE_BYTES)), min(df.sparkSession.sparkContext.defaultParallelism, size >> 20))


def in_ranges(df: DataFrame, n: int | None, time: str, *before: str) -> DataFrame:
    """Deal rows into ``n`` partitions in the order of the columns ``before`` and then of ``time``, with about as many rows each.

    Without ``n``, there are as many as ``ranges_for`` says, or more where these would get over ``RANGE_ROWS`` rows each.
    Only full hours are told apart, so rows of one hour stay together. They are counted in a pass over the columns that
    decide the order, where ``repartitionByRange`` would compute whole rows a second time to find its bounds.
    """
    if n == 1:
        return df.repartition(1)
    keys = {f"_key_{i}": column for i, column in enumerate([*map(F.col, before), F.floor(whole_seconds(time) / 3600)])}
    hours = df.groupBy(*(column.alias(name) for name, column in keys.items())).agg(F.count("*").alias("_rows"))
    if n is None:
        # Kept, so that finding the number of ranges takes no second pass.
        hours = cut_lineage(hours)
        rows = hours.agg(F.sum("_rows")).first()[0] or 0
        n = max(ranges_for(df), -(-rows // RANGE_ROWS))
    # One row per hour, whatever the number of trips.
    earlier = F.sum("_rows").over(Window.orderBy(*keys)) - F.col("_rows")
    total = F.sum("_rows").over(Window.partitionBy())
    ranges = hours.select(*keys, F.floor(earlier * n / total).cast("int").alias("_range"))
    same = [column.eqNullSafe(F.col(name)) for name, column in keys.items()]
    return df.join(F.broadcast(ranges), same, "left").repartitionById(n, "_range").drop(*keys, "_range")


def append_rows(df: DataFrame, location: str) -> None:
    """Append rows to a log-style Parquet folder; each append commits its own files."""
    df.write.mode("append").parquet(location)
