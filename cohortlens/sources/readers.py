"""Readers of the raw inputs, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw input table (Parquet) with its explicit schema, never inferring types."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(path)


class Inputs:
    """The raw tables of one data folder, read lazily by name (``<folder>/<table>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_input(self.spark, self.path(table), table)
        return self._cache[table]

    @property
    def panel(self) -> DataFrame:
        return self.table("survey_panel")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def staff(self) -> DataFrame:
        return self.table("staff")

    @property
    def submissions(self) -> DataFrame:
        return self.table("submissions")

    @property
    def outcomes(self) -> DataFrame:
        return self.table("dropout_outcomes")
