"""Re-issued monthly files delivered as raw text lines.

Lines are parsed permissively with column expressions: each file's header (if
any) names the field order, bad fields become null, and every line keeps its
file name and line number.  Headers are found per file with one small
aggregation and joined back to the lines with a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.calendar import batch_of_file, calendar_parts
from roadflow.operators.joins import join_small_side

BOM = "﻿"
# Field order of a monthly file without a header.
DEFAULT_ORDER = ("DATE_TIME", "LONGITUDE", "LATITUDE", "GEOHASH", "MINIMUM_SPEED",
                 "MAXIMUM_SPEED", "AVERAGE_SPEED", "NUMBER_OF_VEHICLES")
INTEGER_FIELDS = ("MINIMUM_SPEED", "MAXIMUM_SPEED", "AVERAGE_SPEED", "NUMBER_OF_VEHICLES")
DECIMAL_FIELDS = ("LONGITUDE", "LATITUDE")
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
INGESTED_COLUMNS = ["file_name", "line_no", "date_time", "year", "month", "hour", "latitude",
                    "longitude", "geohash", "minimum_speed", "maximum_speed", "average_speed",
                    "number_of_vehicles", "batch"]
# Reasons a data line is quarantined, in the order they are checked.
LINE_CHECKS = ("field_count", "bad_timestamp", "no_geohash", "bad_number")


def classify_lines(feed: DataFrame) -> DataFrame:
    """Feed lines with cleaned ``text``, trimmed ``fields`` and ``kind``.

    ``text`` drops a leading byte-order mark and one trailing carriage return;
    fields split on commas and lose surrounding spaces and double quotes.
    ``kind`` is ``empty``, ``comment`` (starts with '#'), ``header`` (first
    field DATE_TIME) or ``data``.
    """
    line = F.col("line")
    no_bom = F.when(line.startswith(BOM), F.expr("substring(line, 2)")).otherwise(line)
    text = F.when(no_bom.endswith("\r"), F.expr("substring(_nb, 1, length(_nb) - 1)"))
    staged = feed.withColumn("_nb", no_bom)
    staged = staged.withColumn("text", text.otherwise(F.col("_nb"))).drop("_nb")
    fields = F.transform(F.split(F.col("text"), ",", -1), lambda f: F.trim(f, F.lit(' "')))
    staged = staged.withColumn("fields", fields)
    kind = (F.when(F.col("text") == "", "empty")
            .when(F.col("text").startswith("#"), "comment")
            .when(F.col("fields")[0] == "DATE_TIME", "header")
            .otherwise("data"))
    return staged.withColumn("kind", kind)


def file_headers(classified: DataFrame) -> DataFrame:
    """The first header line of each file that has one: file_name, header_fields, header_line_no."""
    return (classified.where(F.col("kind") == "header")
            .groupBy("file_name")
            .agg(F.min_by("fields", "line_no").alias("header_fields"),
                 F.min("line_no").alias("header_line_no")))


def _position(name: str) -> Column:
    default = DEFAULT_ORDER.index(name) + 1
    return F.when(F.col("header_fields").isNull(), F.lit(default)).otherwise(
        F.array_position(F.col("header_fields"), F.lit(name)).cast("int"))


def _field(name: str) -> Column:
    pos = _position(name)
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos))


def bind_fields(classified: DataFrame, headers: DataFrame,
                headers_rows: int | None = None) -> DataFrame:
    """Data lines with one text column per field, bound by the file's header or the default order."""
    data = classified.where(F.col("kind") == "data")
    joined = join_small_side(data, headers.select("file_name", "header_fields"), "file_name", "left",
                             small_rows=headers_rows)
    return joined.select("file_name", "line_no", "line",
                         F.size("fields").alias("n_fields"),
                         *[_field(n).alias(f"f_{n}") for n in DEFAULT_ORDER])


def parse_bound(bound: DataFrame) -> DataFrame:
    """Typed staged columns from bound text fields; anything unparseable becomes null."""
    dt_text = F.col("f_DATE_TIME")
    ts = F.when(dt_text.rlike(TIMESTAMP_PATTERN),
                F.regexp_replace(dt_text, "T", " ").try_cast("timestamp_ntz"))

    def integer(n: str) -> Column:
        c = F.col(f"f_{n}")
        return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))

    def decimal(n: str) -> Column:
        c = F.col(f"f_{n}")
        return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("float"))

    typed = bound.select(
        "file_name", "line_no", ts.alias("date_time"),
        decimal("LATITUDE").alias("latitude"), decimal("LONGITUDE").alias("longitude"),
        F.when(F.col("f_GEOHASH") != "", F.col("f_GEOHASH")).alias("geohash"),
        integer("MINIMUM_SPEED").alias("minimum_speed"),
        integer("MAXIMUM_SPEED").alias("maximum_speed"),
        integer("AVERAGE_SPEED").alias("average_speed"),
        integer("NUMBER_OF_VEHICLES").alias("number_of_vehicles"),
        batch_of_file("file_name").alias("batch"))
    return typed.select("file_name", "line_no", "date_time", *calendar_parts("date_time"),
                        *INGESTED_COLUMNS[6:])


def line_problem(bound: DataFrame | None = None) -> Column:
    """The first check a bound data line fails, or null."""
    def bad_integer(n: str) -> Column:
        c = F.col(f"f_{n}")
        return (c != "") & ~F.coalesce(c.rlike(INTEGER_PATTERN) & c.try_cast("int").isNotNull(),
                                       F.lit(False))

    def bad_decimal(n: str) -> Column:
        c = F.col(f"f_{n}")
        return (c != "") & ~F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))

    bad_number = F.lit(False)
    for n in INTEGER_FIELDS:
        bad_number = bad_number | F.coalesce(bad_integer(n), F.lit(False))
    for n in DECIMAL_FIELDS:
        bad_number = bad_number | F.coalesce(bad_decimal(n), F.lit(False))
    dt_text = F.col("f_DATE_TIME")
    return (F.when(F.col("n_fields") != len(DEFAULT_ORDER), "field_count")
            .when(dt_text.isNull() | (dt_text == "") | ~dt_text.rlike(TIMESTAMP_PATTERN),
                  "bad_timestamp")
            .when(F.col("f_GEOHASH").isNull() | (F.col("f_GEOHASH") == ""), "no_geohash")
            .when(bad_number, "bad_number"))


def bound_lines(feed: DataFrame) -> DataFrame:
    classified = classify_lines(feed)
    headers = file_headers(classified)
    return bind_fields(classified, headers)


def ingest_reissued_files(feed: DataFrame) -> DataFrame:
    """Typed staged rows of every data line, with its file name and line number."""
    return parse_bound(bound_lines(feed))


def quarantine_feed_lines(feed: DataFrame) -> DataFrame:
    """Data lines that cannot be loaded cleanly, with the first reason and the stored line."""
    bound = bound_lines(feed)
    return (bound.select("file_name", "line_no", line_problem().alias("reason"), "line")
            .where(F.col("reason").isNotNull()))


def check_file_headers(feed: DataFrame) -> DataFrame:
    """Per file: byte-order mark, header text and order, line endings, data lines, line range."""
    classified = classify_lines(feed)
    per_file = classified.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line").startswith(BOM))).alias("has_bom"),
        F.max(F.col("line").endswith("\r")).alias("crlf"),
        F.count_if(F.col("kind") == "data").alias("data_lines"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.min_by(F.when(F.col("kind") == "header", F.col("fields")),
                 F.when(F.col("kind") == "header", F.col("line_no"))).alias("header_fields"))
    lat = F.array_position("header_fields", "LATITUDE")
    lon = F.array_position("header_fields", "LONGITUDE")
    return per_file.select(
        "file_name",
        F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
        F.col("header_fields").isNotNull().alias("has_header"),
        F.array_join("header_fields", ",").alias("header"),
        F.coalesce((lat > 0) & (lon > 0) & (lat < lon), F.lit(False)).alias("swapped"),
        F.coalesce("crlf", F.lit(False)).alias("crlf"),
        "data_lines", "first_line_no", "last_line_no")
