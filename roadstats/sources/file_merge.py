"""Merging the small files of a partitioned JSON table.

The rows of a folder are written to a new folder, and the table's partition is
then pointed at it with one change of the catalog. Readers by table name see
either the old files or the new ones, so no row is missing or doubled at any
time, and a run that stops halfway leaves partitions that are merged and
partitions that are as before. Old files stay for readers that still hold
them; removing them is left to the retention policy.

A merged partition no longer lies under the table's own folder. Read the table
by name from then on, and append with ``insertInto``, which writes to the
folder of each partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstats.sources.raw_store import RAW_PARTITIONS, partition_spec
from roadstats.sources.staged import new_version_path, written

MAX_FILE_BYTES = 128 * 1024 * 1024
_JSON_OPTIONS = {"ignoreNullFields": "false"}
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _same_folder(a: str, b: str, partitions: list[str]) -> Column:
    return reduce(Column.__and__, (F.col(f"{a}.{p}").eqNullSafe(F.col(f"{b}.{p}")) for p in partitions))


def stored_files(table: DataFrame, partitions: list[str] = RAW_PARTITIONS) -> DataFrame:
    """One row per data file of a table: its folder's keys, path, bytes and rows."""
    keys = table.select(*partitions, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes"))
    return keys.groupBy(*partitions, "path").agg(F.max("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def folder_sizes(files: DataFrame, partitions: list[str] = RAW_PARTITIONS) -> DataFrame:
    """Rows, files and bytes per folder; ``listing`` tells whether its files have changed."""
    return files.groupBy(*partitions).agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").alias("bytes"),
        F.max("bytes").alias("largest"),
        F.sum(F.xxhash64("path", "bytes").cast("decimal(38,0)")).alias("listing"),
    )


def _room(max_bytes: int) -> int:
    """Bytes planned per file. The rest is for the row that crosses the end of a file."""
    return max_bytes - max_bytes // 128


def to_merge(folders: DataFrame, max_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """The folders with more files than their bytes need, or with a file above ``max_bytes``."""
    needed = F.ceil(F.col("bytes") / _room(max_bytes))
    return folders.where((F.col("files") > needed) | (F.col("largest") > max_bytes))


def _numbered_files(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Rows with ``file``, the number within their folder of the file that they go to.

    Folders that fit one file need no order. In the others a row's place is its
    position in its old file plus the length of the files before that one, so no
    task sorts more than one old file.
    """
    one = rows.where(F.col("bytes") <= _room(max_bytes)).withColumn("file", F.lit(0).cast("long"))
    large = rows.where(F.col("bytes") > _room(max_bytes))
    data = [c for c in rows.columns if c not in ("folder", "bytes", "path")]
    length = F.octet_length(F.to_json(F.struct(*data), _JSON_OPTIONS)) + 1
    large = large.withColumn("length", length.cast("long"))
    before = Window.partitionBy("folder").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    starts = large.groupBy("folder", "path").agg(F.sum("length").alias("length")).select(
        "folder", "path", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("folder", "path").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        large.withColumn("position", F.monotonically_increasing_id())
        .withColumn("offset", F.coalesce(F.sum("length").over(within), F.lit(0)))
        .join(starts, ["folder", "path"])
        .withColumn("file", F.floor((F.col("start") + F.col("offset")) / _room(max_bytes)))
    )
    return one.unionByName(placed.select(*one.columns))


@contextmanager
def _many_folders_a_task(spark: SparkSession) -> Iterator[None]:
    """List folders in a few tasks for each core; by default Spark starts a task for each folder."""
    given = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, given)


def merge_files(
    spark: SparkSession,
    table: str,
    root: str,
    where: Column | str | None = None,
    partitions: list[str] = RAW_PARTITIONS,
    max_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Merge the files of each folder of ``table`` into as few as possible, none above ``max_bytes``.

    ``where`` limits the run to some partitions, such as yesterday's. New
    files go to a folder of this run under ``root``. Folders that need no
    merging are left untouched, so a second run writes nothing. A folder whose
    files changed while it was merged keeps them and waits for the next run;
    do not append to a folder in the moment in which its partition is switched.

    Rows are written with the table's columns. A line that is not JSON reads as
    a row of nulls before and after. Returns one row per folder with its rows
    and its numbers of files before and after.
    """
    with _many_folders_a_task(spark):
        return _merge(spark, table, root, where, partitions, max_bytes)


def _merge(
    spark: SparkSession, table: str, root: str, where: Column | str | None, partitions: list[str], max_bytes: int
) -> DataFrame:
    spark.catalog.refreshTable(table)

    def selected() -> DataFrame:
        return spark.table(table) if where is None else spark.table(table).where(where)

    before = written(folder_sizes(stored_files(selected(), partitions), partitions), "folder-sizes")
    chosen = to_merge(before, max_bytes).withColumn("folder", F.xxhash64(F.lit(0), F.to_json(F.struct(*partitions))))
    todo = chosen.collect()  # one row per folder to merge, as the catalog needs one change for each
    if todo:
        location = new_version_path(root)
        data = [c for c in spark.table(table).columns if c not in partitions]
        keys = chosen.select(*partitions, "folder", "bytes")
        rows = (
            selected().select("*", F.col("_metadata.file_path").alias("path")).alias("r")
            .join(keys.alias("k"), _same_folder("r", "k", partitions))
            .select(*(F.col(f"r.{c}") for c in data), "r.path", "k.folder", "k.bytes")
        )
        # Files of one folder go to tasks of their own, so each task writes one file per folder it meets.
        most = max(-(-row["bytes"] // _room(max_bytes)) for row in todo) + 1
        total = sum(row["bytes"] for row in todo)
        tasks = max(most, -(-total // max_bytes), spark.sparkContext.defaultParallelism)
        task = F.pmod(F.col("folder") + F.col("file"), F.lit(tasks)).cast("int")
        _numbered_files(rows, max_bytes).repartitionById(tasks, task).select(*data, "folder").write.partitionBy(
            "folder"
        ).options(**_JSON_OPTIONS).json(location)
        spark.catalog.refreshTable(table)
        now = folder_sizes(stored_files(selected(), partitions), partitions)
        same = now.alias("n").join(chosen.alias("c"), _same_folder("n", "c", partitions)).where("n.listing = c.listing")
        unchanged = {row["folder"] for row in same.select("c.folder").collect()}
        for row in todo:
            if row["folder"] in unchanged:
                spec = partition_spec(row, partitions)
                spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{location}/folder={row['folder']}'")
        spark.catalog.refreshTable(table)
    after = written(folder_sizes(stored_files(selected(), partitions), partitions), "folder-sizes") if todo else before
    return (
        before.alias("b").join(after.alias("a"), _same_folder("b", "a", partitions))
        .select(*(f"b.{p}" for p in partitions), "b.rows", F.col("b.files").alias("files_before"), F.col("a.files").alias("files_after"))
    )
