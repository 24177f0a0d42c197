"""Intermediate tables of one run, removed again once nothing reads them."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tradelake.sources.tables import shared_dir


class Scratch:
    """A new folder in the cluster's shared folder, for tables that a run writes for itself.

    A stored table is read back instead of being computed again, also after
    an executor is lost. ``drop`` deletes tables of this object alone; their
    folder has a name that nobody else was given.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.base = f"{shared_dir(spark).rstrip('/')}/{name}-{uuid4().hex}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.base}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str | None = None) -> None:
        """Delete one table, or all of them and the folder; what was built from them must be stored by then."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.base if name is None else f"{self.base}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
