"""Survey deliveries that come as text files: comma-separated records below a line of column
names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.session import work_dir

#: Column with the text of a record that doesn't fit its columns.
RAW_RECORD = "raw_record"
OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "dateFormat": "yyyy-MM-dd",
    # An unquoted empty value reads as this string, which no text holds, and so as null.
    "nullValue": "\0",
    # All files must have the same columns in the same order.
    "enforceSchema": "false",
}


def read_text_delivery(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(loaded, broken): the typed rows of a delivery, and the records set aside.

    ``path`` is a UTF-8 file or a folder of such files with the same columns. Columns are found
    by name; others than those of ``schema`` are left out, and a missing one is an error. A
    record is broken when it has too few or too many values, or one that isn't of its column's
    type; ``broken`` has its text as raw_record. An empty value is null, a quoted empty one is
    empty text. Repeated rows stay, and values are not judged otherwise.

    A quoted value may hold line breaks, so one task reads a file from its beginning to its end;
    large deliveries should come as several files."""
    names = spark.read.options(header="true", encoding="UTF-8", multiLine="true", escape='"').csv(path).columns
    missing = [f.name for f in schema if f.name not in names]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    types = {f.name: f.dataType for f in schema}
    as_written = T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in names] + [T.StructField(RAW_RECORD, T.StringType())])
    # The text is read and checked once, into files that many tasks can read.
    checked = work_dir(spark, "text-delivery")
    spark.read.schema(as_written).options(**OPTIONS, columnNameOfCorruptRecord=RAW_RECORD).csv(path).write.parquet(checked)
    records = spark.read.parquet(checked)
    broken = F.col(RAW_RECORD).isNotNull()
    return records.where(~broken).select(schema.fieldNames()), records.where(broken).select(RAW_RECORD)


def load_text_delivery(spark: SparkSession, path: str, schema: T.StructType, quarantine_dir: str | None = None) -> DataFrame:
    """The typed rows of a delivery (see read_text_delivery). The text of broken records is
    written to ``quarantine_dir``, or to a new folder under the shared work folder."""
    loaded, broken = read_text_delivery(spark, path, schema)
    broken.write.parquet(quarantine_dir or work_dir(spark, "broken-records"))
    return loaded
