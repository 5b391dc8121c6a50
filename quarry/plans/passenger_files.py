"""Passenger records that arrive as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.sources.records import read_csv_records, read_json_records, store_records

PASSENGERS = ("passenger_id long, survived int, pclass int, name string, sex string, age double, sib_sp int, parch int, "
              "ticket string, fare double, cabin string, embarked string")


def take_in_passengers(spark: SparkSession, csv: str, json: str, store: str) -> DataFrame:
    """One table from the CSV and JSON-lines files; a rerun replaces it."""
    schema = StructType.fromDDL(PASSENGERS)
    records = read_csv_records(spark, csv, schema).unionByName(read_json_records(spark, json, schema))
    return store_records(records, schema.names, store)
