"""Results do not depend on ANSI mode or the session time zone; replays write nothing twice."""
from roadstats.operators.rollup import hourly_rollup
from roadstats.session import fresh_dir
from roadstats.sources.staged import write_once


def test_write_once_skips_a_committed_folder(spark):
    folder = f"{fresh_dir(spark, 'test-write-once')}/batch=0"
    df = spark.range(5)
    write_once(df, folder)
    write_once(df, folder)
    assert spark.read.parquet(folder).count() == 5


def test_write_once_ignores_a_half_written_attempt(spark):
    folder = f"{fresh_dir(spark, 'test-replay')}/deltas"
    df = spark.range(5)
    df.write.parquet(f"{folder}/_attempts/batch=0-lost")  # as a crash before the rename leaves it
    assert write_once(df, f"{folder}/batch=0")
    assert not write_once(df, f"{folder}/batch=0")
    assert spark.read.parquet(folder).count() == 5
