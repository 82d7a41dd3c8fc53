"""The database source and sink: SQL text and options, without a server, and loads into a process-local database."""

import math

import pytest
from pyspark.sql import functions as F

from roadstats import __main__ as cli
from roadstats.plans import storage
from roadstats.sources.tables import read_hourly


def test_each_commit_has_at_most_a_batch_of_rows(spark, sf001, tmp_path):
    rows = read_hourly(spark, sf001)
    rows.write.option("maxRecordsPerFile", "700").parquet(f"{tmp_path}/rows")
    staged = storage.one_file_per_task(spark, f"{tmp_path}/rows")
    sizes = [r["count"] for r in staged.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) == 700 and sum(sizes) == rows.count()


def test_command_line_refuses_unknown_arguments(capsys):
    with pytest.raises(SystemExit):
        cli.main(["hourly_db_load", "data", "--set", "colour=red"])
    assert "takes no colour" in capsys.readouterr().err
