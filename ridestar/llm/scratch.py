"""Intermediate tables of one run, kept where every executor can read them.

A step that is read more than once is written as Parquet under the shared
folder of the session (``spark.checkpoint.dir``) and read back, which also cuts
the lineage: a lost executor never forces earlier steps to run again.  The shuffle
files of a step are removed once its table is written.

Tables of ids take many times their size on disk once they are in memory.  Steps are
planned with that in mind, so that no large one is broadcast through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ridestar.sources.store import new_run_folder

STEP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Bytes in memory for each byte of Parquet, by which joins are planned.
    "spark.sql.sources.fileCompressionFactor": "20",
    # Long texts fill a batch by bytes, not by rows.  Spark and its Python workers each hold copies of it.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``STEP_CONF`` to the session for the time of one step."""
    before = {key: spark.conf.get(key) for key in STEP_CONF}
    for key, value in STEP_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


class Scratch:
    """Names and removes the intermediate tables that one run writes."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_folder(spark, job)
        self._written: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
        """Write ``df`` and return it read back from the shared folder."""
        path = f"{self.root}/{name}-{len(self._written)}"
        with step_settings(self.spark):
            df.write.mode("errorifexists").option("compression", compression).parquet(path)
        self._written[path] = name
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables of these names that this object wrote; others stay."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in [p for p, n in self._written.items() if n in names]:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)
            self._written[path] = ""
