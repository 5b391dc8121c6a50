"""Named Parquet tables kept one file (or folder) per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; column pruning and filters are
    pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(folder, name))


# A micro-batch has fixed costs, and jobs read what earlier ones stored. So the
# number of batches follows the size of a table, not the number of its files.
BATCH_BYTES = 256 << 20


def _paced(stream: DataStreamReader, files_per_trigger: int | None) -> DataStreamReader:
    if files_per_trigger:
        return stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.option("maxBytesPerTrigger", BATCH_BYTES)


def stream_table(spark: SparkSession, folder: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream: every new file of the table that lands
    in ``folder`` is read once, ``files_per_trigger`` files per micro-batch or,
    without that, as many as BATCH_BYTES hold (at least one)."""
    schema = read_table(spark, folder, name).schema
    return (_paced(spark.readStream.schema(schema), files_per_trigger)
            .option("pathGlobFilter", f"{name}.parquet")
            .parquet(folder))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a directory on the cluster file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table_any(spark: SparkSession, folder: str, name: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Like :func:`stream_table`, but also accepts a table stored as a
    folder of part files."""
    path = table_path(folder, name)
    if is_folder(spark, path):
        schema = spark.read.parquet(path).schema
        return _paced(spark.readStream.schema(schema), files_per_trigger).parquet(path)
    return stream_table(spark, folder, name, files_per_trigger)
