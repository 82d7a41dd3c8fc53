"""Hourly tables in one folder per UTC date, of which a rewrite replaces only the dates it changes.

Readers use a view. Behind it lies one version of the table, whose date
partitions each point at the folder where that date was last written. A rewrite
writes the changed dates to a new folder, registers a version that combines
them with the folders of all other dates, and switches the view in one step.
Earlier versions stay in place for readers still holding them.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.functions import timeparse as tp
from roadstats.sources.raw_store import register_partitioned_table
from roadstats.sources.staged import new_version_path

DATE = "dt"
#: Date key of rows without an hour.
NO_DATE = "none"
PARTITIONS_PER_STATEMENT = 1000


def date_key(hour: str = "hour_ts") -> Column:
    return F.coalesce(tp.utc_dt(hour), F.lit(NO_DATE)).alias(DATE)


def dates_between(start: str, end: str) -> list[str]:
    """Date keys of all hours from ``start`` to ``end`` (``yyyy-MM-dd HH:mm``)."""
    first, last = (date.fromisoformat(t[:10]) for t in (start, end))
    return [str(first + timedelta(days=i)) for i in range((last - first).days + 1)]


def _version_table(view: str, path: str) -> str:
    return f"{view}_{path.rpartition('-')[2]}"


def current_version(spark: SparkSession, view: str) -> str:
    """Folder of the version that readers of ``view`` see."""
    version = spark.sql(f"SHOW TBLPROPERTIES {view} ('version')").first()["value"]
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {view}_{version}").where("col_name = 'Location'")
    return described.first()["data_type"].rpartition("/")[0]


def stage_dates(
    spark: SparkSession, view: str, rows: DataFrame, root: str, dates: list[str] | None = None
) -> str:
    """Write ``rows`` as the next content of ``dates`` and return the new version's folder.

    All other dates keep their folders; without ``dates`` the whole table is
    replaced. Readers notice nothing until :func:`switch_dates`.
    """
    path = new_version_path(root, view)
    rows = rows.drop(DATE).withColumn(DATE, date_key())
    rows.hint("rebalance", DATE).write.partitionBy(DATE).parquet(f"{path}/rows")
    folders = (
        spark.read.schema(rows.schema).parquet(f"{path}/rows").select(DATE).distinct()
        .withColumn("folder", F.concat(F.lit(f"{path}/rows/{DATE}="), DATE))
    )
    if dates is not None:
        kept = spark.read.parquet(f"{current_version(spark, view)}/folders").where(~F.col(DATE).isin(dates))
        folders = kept.unionByName(folders)
    folders.coalesce(1).write.parquet(f"{path}/folders")

    table = _version_table(view, path)
    register_partitioned_table(spark, table, f"{path}/rows", rows.schema, [DATE], "parquet")
    places = spark.read.parquet(f"{path}/folders").collect()  # one row per date
    for at in range(0, len(places), PARTITIONS_PER_STATEMENT):
        some = places[at : at + PARTITIONS_PER_STATEMENT]
        parts = " ".join(f"PARTITION ({DATE} = '{p[DATE]}') LOCATION '{p.folder}'" for p in some)
        spark.sql(f"ALTER TABLE {table} ADD {parts}")
    return path


def switch_dates(spark: SparkSession, view: str, path: str) -> DataFrame:
    """Let readers of ``view`` see the version staged at ``path``."""
    table = _version_table(view, path)
    version = path.rpartition("-")[2]
    spark.sql(f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('version' = '{version}') AS SELECT * FROM {table}")
    return spark.table(view)


def replace_dates(
    spark: SparkSession, view: str, rows: DataFrame, root: str, dates: list[str] | None = None
) -> DataFrame:
    """Stage ``rows`` as the next content of ``dates``, switch, and return the table."""
    return switch_dates(spark, view, stage_dates(spark, view, rows, root, dates))
