"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that nothing has used before."""
    return f"{shared_dir(spark)}/text/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and return a reader of it.

    Later steps then read only the columns they need, a lost executor costs no earlier step, and
    Spark knows the table's size when it chooses how to join it.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ShortTables:
    """Stored tables of large rows that are removed once they have been used.

    Shuffled data is removed as well, as soon as the job that needed it has ended.
    """

    SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[int, str] = {}

    def __enter__(self) -> ShortTables:
        self.before = self.spark.conf.get(self.SETTING, "false")
        self.spark.conf.set(self.SETTING, "true")
        return self

    def __exit__(self, *_) -> None:
        self.spark.conf.set(self.SETTING, self.before)
        for table in list(self.paths):
            self._remove(table)

    def store(self, df: DataFrame, name: str, by: str | None = None) -> DataFrame:
        """Write ``df``, with ``by`` in a folder for each value of this column."""
        path = new_folder(self.spark, name)
        # Small row groups, as a task reads a whole one.
        writer = df.write.option("compression", "zstd").option("parquet.block.size", 16 << 20)
        (writer.partitionBy(by) if by else writer).parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = path
        return table

    def remove(self, *tables: DataFrame) -> None:
        for table in tables:
            self._remove(id(table))

    def remove_part(self, table: DataFrame, part: str) -> None:
        """Remove one folder of a table that is no longer read as a whole."""
        self._delete(f"{self.paths[id(table)]}/{part}")

    def _remove(self, table: int) -> None:
        self._delete(self.paths.pop(table))

    def _delete(self, path: str) -> None:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
