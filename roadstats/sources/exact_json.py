"""JSON values exactly as they were written.

Spark's JSON functions write numbers and nested values anew: ``1.50`` becomes
``1.5``. Its file reader does not, so texts take the way through a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from roadstats.session import fresh_dir

#: Ends a line. Strict JSON never holds this character as it is, but may hold line feeds.
RECORD_END = "\x1e"


def read_as_written(texts: DataFrame, column: str, kind: str) -> DataFrame:
    """``texts`` with the strict JSON text of ``column`` read as ``kind``.

    Values that are not strings come out as written where ``kind`` asks for a
    string. The texts are written to a new folder of the shared folder.
    """
    spark, keys = texts.sparkSession, [c for c in texts.columns if c != column]
    path = fresh_dir(spark, "json-values")
    line = F.concat(F.lit('{"key":'), F.to_json(F.struct(*keys)), F.lit(',"value":'), F.col(column), F.lit("}"))
    texts.select(line.alias("value")).write.option("lineSep", RECORD_END).text(path)
    schema = StructType().add("key", texts.select(*keys).schema).add("value", DataType.fromDDL(kind))
    lines = spark.read.schema(schema).option("lineSep", RECORD_END).json(path)
    return lines.select("key.*", F.col("value").alias(column))
