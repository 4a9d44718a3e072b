"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from metrolake.session import shared_folder


def new_folder(spark, label: str) -> str:
    """A new path below the shared folder; what is written there goes when the session ends."""
    path = f"{shared_folder(spark)}/corpus/{label}-{uuid.uuid4().hex}"
    jvm, hadoop = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(hadoop)
    files.mkdirs(target)
    files.deleteOnExit(target)
    return path


def stored(df: DataFrame, label: str = "stage") -> DataFrame:
    """The same rows, read back from a compressed table, so that lost executors cost no recomputation."""
    spark = df.sparkSession
    path = new_folder(spark, label) + "/table"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
