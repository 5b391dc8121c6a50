"""Typed records from CSV and JSON-lines files, with those set aside that
cannot be read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.operators.sizing import broadcast_if_small

# Records span lines, quotes are doubled, and spaces and backslashes are kept.
# A missing value is empty without quotes, an empty text has them.
CSV_FORMAT = {"escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Stands for a missing value while files are read; no text holds this character.
_MISSING = "\ufdd0"


def read_csv_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Records of all CSV files at ``path`` with the columns of ``schema``.

    Each file starts with a header; its columns may come in any order. Adds
    ``file``, ``record`` (the text of a record with too few or too many
    fields) and ``reject_reason``: ``fields``, ``header`` for records of a
    file without the expected one, or the column whose value has the wrong
    type.
    """
    names = [f"_{i}" for i in range(len(schema))]
    texts = StructType([StructField(n, StringType()) for n in [*names, "record"]])
    rows = (spark.read.schema(texts).options(**CSV_FORMAT).option("multiLine", "true").option("nullValue", _MISSING)
            .option("columnNameOfCorruptRecord", "record").csv(path)
            .select(F.array(*names).alias("fields"), "record", F.col("_metadata.file_path").alias("file")))
    is_header = F.sort_array("fields") == F.array(*[F.lit(n) for n in sorted(schema.names)])
    headers = rows.where(is_header).groupBy("file").agg(F.first("fields").alias("header"))
    rows = rows.where(~is_header | F.col("record").isNotNull()).join(broadcast_if_small(headers), "file", "left")

    def text(name: str) -> Column:
        return F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1)

    wrong = F.when(F.col("record").isNotNull(), "fields").when(F.col("header").isNull(), "header")
    for field in schema:
        wrong = wrong.when(text(field.name).isNotNull() & text(field.name).try_cast(field.dataType).isNull(), field.name)
    return rows.select(*[text(f.name).try_cast(f.dataType).alias(f.name) for f in schema], "file",
                       F.coalesce("record", F.when(wrong.isNotNull(), F.to_json("fields"))).alias("record"), wrong.alias("reject_reason"))


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Records of all JSON-lines files at ``path``; fields that a record lacks
    are null. Adds the same columns as :func:`read_csv_records`; a record
    that cannot be read as a whole has the reason ``json``."""
    rows = (spark.read.schema(StructType([*schema, StructField("record", StringType())]))
            .option("columnNameOfCorruptRecord", "record").json(path))
    return rows.select(*schema.names, F.col("_metadata.file_path").alias("file"), "record",
                       F.when(F.col("record").isNotNull(), "json").alias("reject_reason"))


def store_records(records: DataFrame, columns: list[str], store: str) -> DataFrame:
    """Replace the table at ``store`` with what could be read, and return it.
    Other records lie beside it with file, text and reason
    (``readable=false``)."""
    (records.withColumn("readable", F.col("reject_reason").isNull())
     .write.mode("overwrite").partitionBy("readable").parquet(store))
    schema = records.schema.add("readable", "boolean")
    return records.sparkSession.read.schema(schema).parquet(store).where("readable").select(*columns)
