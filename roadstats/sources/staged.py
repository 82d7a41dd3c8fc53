"""Staged rewrites of file tables: write a new version, then switch the table to it.

File tables have no DELETE or MERGE, and overwriting a folder while reading
from it destroys the input. Every rewrite therefore writes a complete new
version into a fresh folder and then points the catalog table at it with one
metadata change, so readers by name see either the old or the new version,
never a partial one. Old versions stay in place for readers still holding
them; removing them is left to the operator's retention policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from roadstats.session import fresh_dir


def new_version_path(root: str, table: str = "") -> str:
    """A new, unused folder ``<root>/<table>/v<UTC time>-<id>`` (no table level when empty)."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    parent = root.rstrip("/") + (f"/{table.replace('.', '__')}" if table else "")
    return f"{parent}/v{stamp}-{uuid.uuid4().hex[:8]}"


def switch_table(spark: SparkSession, table: str, location: str, fmt: str = "parquet") -> None:
    """Point ``table`` at ``location``, creating the table on first use."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING {fmt} LOCATION '{location}'")


def write_version(df: DataFrame, root: str, table: str, fmt: str = "parquet") -> str:
    """Write ``df`` completely into a new version folder and return its path."""
    location = new_version_path(root, table)
    df.write.format(fmt).mode("errorifexists").save(location)
    return location


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder of the shared folder and read back.

    Later steps then neither repeat the work nor depend on any one executor.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(
    spark: SparkSession, df: DataFrame, table: str, root: str, fmt: str = "parquet"
) -> DataFrame:
    """Stage ``df`` as the next version of ``table``, switch, and return the table."""
    location = write_version(df, root, table, fmt)
    switch_table(spark, table, location, fmt)
    return spark.table(table)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; errors other than its absence are raised."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in ``path``; none if it is absent."""
    if not exists(spark, path):
        return []
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)
    return [status.getPath().getName() for status in found if status.isDirectory()]


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a completed Spark write already produced ``folder`` (its success marker exists)."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.format("text").load(f"{folder.rstrip('/')}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def publish(spark: SparkSession, written: str, target: str) -> None:
    """Give the finished file or folder ``written`` its final name in one step.

    A file takes the place of an earlier file of that name; a folder may not.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    source, goal = hadoop.Path(written), hadoop.Path(target)
    conf = spark._jsc.hadoopConfiguration()
    goal.getFileSystem(conf).mkdirs(goal.getParent())
    options = spark._sc._gateway.new_array(hadoop.Options.Rename, 1)
    is_file = source.getFileSystem(conf).getFileStatus(source).isFile()
    options[0] = hadoop.Options.Rename.OVERWRITE if is_file else hadoop.Options.Rename.NONE
    files = hadoop.FileContext.getFileContext(source.getFileSystem(conf).getUri(), conf)
    files.rename(source, goal, options)


def write_once(df: DataFrame, folder: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> bool:
    """Write ``df`` to ``folder`` unless that was done before; returns whether it wrote.

    Every attempt writes to a folder of its own, which readers of the parent
    ignore, and gets the final name once it is complete. A replay after a
    crash therefore never meets half of an earlier attempt, and a replay of
    committed work writes nothing.
    """
    folder = folder.rstrip("/")
    if is_committed(df.sparkSession, folder):
        return False
    parent, _, name = folder.rpartition("/")
    attempt = f"{parent}/_attempts/{name}-{uuid.uuid4().hex[:12]}"
    writer = df.write.format(fmt).mode("errorifexists").partitionBy(*partition_by)
    (writer.option("ignoreNullFields", "false") if fmt == "json" else writer).save(attempt)
    publish(df.sparkSession, attempt, folder)
    return True


def is_committed_any(spark: SparkSession, folder: str) -> bool:
    """Whether any completed write exists below ``folder`` (a success marker one level down)."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.format("text").load(f"{folder.rstrip('/')}/*/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False
