"""Map document sink: one ASCII GeoJSON file."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats.operators.geo import feature_errors
from roadstats.session import fresh_dir
from roadstats.sources.staged import publish, written


def document_lines(features: DataFrame) -> DataFrame:
    """The lines of the FeatureCollection of ``features`` (road_id, feature), in order, in one partition.

    A line holds one feature. So a map may be larger than any one row, and the
    task that writes it sorts on disk where memory does not suffice.
    """
    ends = features.sparkSession.createDataFrame(
        [(0, '{"type":"FeatureCollection","features":['), (2, "]}")], "part int, feature string"
    )
    lines = features.select(F.lit(1).alias("part"), "road_id", "feature").unionByName(ends, allowMissingColumns=True)
    in_order = Window.orderBy("part", "road_id", "feature")
    follows = (F.col("part") == 1) & (F.lag("part").over(in_order) == 1)
    return lines.select(F.concat(F.when(follows, ",").otherwise(""), "feature").alias("line"))


def write_features(features: DataFrame, path: str) -> str:
    """Write ``features`` as the single text file ``path``, sorted by road id; returns the path.

    The file is written beside its place and then renamed, so readers see
    either the earlier map or the new one.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    attempt = f"{parent}/_attempts/{name}-{uuid.uuid4().hex[:12]}"
    document_lines(features).write.mode("errorifexists").text(attempt)
    part = features.sparkSession.read.text(attempt).select("_metadata.file_path").first()[0]
    publish(features.sparkSession, part, path)
    return path


def publish_map(features: DataFrame, path: str) -> DataFrame:
    """Check the features of a map and write them as the document ``path``; returns them.

    Nothing is written when a feature has an error: that raises, and says how
    many errors there are and in which folder all of them are listed.
    """
    spark = features.sparkSession
    features = written(features, "map-features")
    error_list = fresh_dir(spark, "map-errors")
    feature_errors(features).write.json(error_list)
    n_errors = spark.read.text(error_list).count()
    if n_errors:
        raise ValueError(f"map document failed validation with {n_errors} errors, listed in {error_list}")
    write_features(features, path)
    return features
