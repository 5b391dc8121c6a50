"""Files of text as tables and streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def stream_text_files(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Lines of all files below ``folder`` as a stream of ``value`` and
    ``path``. A line ends with a line feed, a carriage return or both."""
    return (spark.readStream.format("text").option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", files_per_batch).load(folder)
            .select("value", F.col("_metadata.file_path").alias("path")))


def name_below(spark: SparkSession, path: Column, folder: str) -> Column:
    """The part of a file's ``path``, as Spark reports it, below ``folder``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath()
    # Reported paths are encoded like URLs, but for the plus sign.
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substring(F.regexp_replace(plain, "^[a-zA-Z0-9+.-]+:(//[^/]*)?", ""), len(root.rstrip("/")) + 2, 1 << 30)
