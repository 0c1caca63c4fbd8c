"""Read whole CSV export files, whose quoted fields may hold line breaks.

The files lie in folders named ``file_id=N``. They are in Latin-1 and of limited size (one
month of order lines), so each is read and cut into records by one task, and many files are read
side by side. A record ends at a line feed outside quotes; the first one is the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import parse_date
from orderlens.sources.csv_files import integer_from_text
from orderlens.sources.extracts import bind_fields, header_names, header_positions, split_fields, strip_carriage_return, unquote

RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+(?:"|\z))++'
EXPONENT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def read_files(spark: SparkSession, folder: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """``file_id`` and ``records`` (texts, the header first, without empty lines) of every file.

    A line with nothing but a carriage return is empty too.
    """
    files = spark.read.format("binaryFile").load(folder)
    return files.select(F.col("file_id").cast("bigint").alias("file_id"), F.filter(F.regexp_extract_all(
        F.decode("content", encoding), F.lit(RECORD_PATTERN), F.lit(0)), lambda record: record != "\r").alias("records"))


def _header() -> Column:
    return F.try_element_at("records", F.lit(1))


def parsed_files(files: DataFrame) -> DataFrame:
    """All data records, parsed by their own file's header; ``line_no`` counts a file's records."""
    bound = header_positions(files.withColumn("text", _header()), "records")
    records = bound.select("*", F.posexplode("records").alias("_at", "text")).where("_at > 0")
    return bind_fields(records.withColumn("line_no", F.col("_at").cast("bigint") + 1))


def column_types(files: DataFrame) -> DataFrame:
    """The first type that fits all values of a column, for every column of every file.

    Tried in order: bigint, double, date, boolean; else, and without any value, string. An
    empty field is no value. Short records lack their last columns; surplus fields are ignored.
    """
    # The names come first: taken beside the records, they would need a copy of the whole file in every record's row.
    named = files.withColumn("_names", header_names(_header()))
    records = named.select("file_id", "_names", F.posexplode("records").alias("_at", "text"))
    # The header itself stays, without values, so that files without data have their columns too.
    fields = records.withColumn("_fields", F.when(F.col("_at") > 0, split_fields(strip_carriage_return(F.col("text")))))
    cells = fields.select("file_id", "_fields", F.posexplode("_names").alias("_column", "column_name")).select(
        "file_id", "_column", "column_name", unquote(F.try_element_at("_fields", F.col("_column") + 1)).alias("value"))
    cells = cells.withColumn("value", F.when(F.col("value") != "", F.col("value")))
    value = F.col("value")
    fits = {
        "bigint": integer_from_text(value).isNotNull(),
        "double": value.rlike(EXPONENT_TEXT),
        "date": value.contains("-") & parse_date(value).isNotNull(),
        "boolean": F.lower(value).isin("true", "false"),
    }
    inferred = F.lit("string")
    for name in reversed(fits):
        inferred = F.when(F.col(name), name).otherwise(inferred)
    return (
        cells.groupBy("file_id", "_column", "column_name")
        .agg(F.count("value").alias("value_count"),
             *[F.bool_and(F.when(value.isNotNull(), fit)).alias(name) for name, fit in fits.items()])
        .select("file_id", (F.col("_column") + 1).alias("position"), "column_name", "value_count", inferred.alias("inferred_type"))
    )
