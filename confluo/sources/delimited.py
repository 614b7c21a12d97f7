"""Delimited-file readers: ';', tab and pipe files, typed or all text, in a stated charset.

Files go through Spark's CSV and text readers, so they are split across
tasks by size and only the projected columns are parsed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from confluo.functions.numbers import parse_double, parse_double_comma, parse_long, parse_whole_number
from confluo.functions.text import clean_text

# A quote character that never occurs, so quotes are read as data.
NO_QUOTE = "\u0000"


def read_delimited(spark: SparkSession, paths: str | list[str], sep: str = ";", header: bool = True,
                   encoding: str = "UTF-8", quotes_are_data: bool = True, by_name: bool = False) -> DataFrame:
    """Read delimited files with every column as text, names from the header.

    Files are united by position (Spark's CSV default); ``by_name`` checks
    each file's header against the schema instead.
    """
    reader = (spark.read.option("sep", sep).option("header", header).option("encoding", encoding)
              .option("inferSchema", False).option("mode", "PERMISSIVE"))
    if quotes_are_data:
        reader = reader.option("quote", NO_QUOTE)
    if by_name:
        reader = reader.option("enforceSchema", False)
    return reader.csv(paths)


def read_directory(spark: SparkSession, folder: str, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """Every ``*.csv`` directly in ``folder`` (not recursive), types inferred, one schema for all."""
    return (spark.read.option("sep", sep).option("header", True).option("encoding", encoding)
            .option("inferSchema", True).option("pathGlobFilter", "*.csv").option("recursiveFileLookup", False)
            .csv(folder))


def read_lines(spark: SparkSession, paths: str | list[str], charset: str = "UTF-8") -> DataFrame:
    """Lines of text files in ``charset`` as (path, value).

    UTF-8 files go through the splittable text reader. Other charsets
    (Windows-1252, ISO-8859-1) are read per file as bytes and decoded here,
    since the text reader always decodes UTF-8; Windows-1252 is ISO-8859-1
    plus the repair of 0x80..0x9F.
    """
    if charset.upper().replace("_", "-") == "UTF-8":
        return spark.read.text(paths).select(F.input_file_name().alias("path"), F.col("value"))
    from confluo.sources.landing import decode_content, text_lines
    raw = spark.read.format("binaryFile").load(paths)
    return raw.select("path", F.explode(text_lines(decode_content("content", charset))).alias("value"))


@dataclass(frozen=True)
class Field:
    """One declared input field: name, type and number format."""

    name: str
    kind: str = "string"        # string, long, double, whole (123.0 stored as bigint)
    decimal: str = "."          # decimal symbol of a double
    grouping: bool = False      # dots group thousands (with a decimal comma)
    trim: bool = True


def _parse(c: Column, field: Field) -> Column:
    text = clean_text(c) if field.trim else F.when(c != "", c)
    if field.kind == "string":
        return text if field.trim else c
    if field.kind == "long":
        return parse_long(text)
    if field.kind == "whole":
        return parse_whole_number(text)
    if field.kind == "double":
        return parse_double_comma(text, field.grouping) if field.decimal == "," else parse_double(text)
    raise ValueError(f"unknown field kind {field.kind}")


def read_typed(spark: SparkSession, paths: str | list[str], fields: list[Field], sep: str = ";",
               encoding: str = "UTF-8", skip_header: bool = True) -> DataFrame:
    """Read files under a declared schema: fields by position, quotes as data, per-field
    type, decimal symbol, grouping and trimming; blank is null, and a value that
    does not parse is null."""
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(fields))])
    raw = (spark.read.schema(schema).option("sep", sep).option("header", skip_header)
           .option("encoding", encoding).option("quote", NO_QUOTE).option("enforceSchema", True).csv(paths))
    return raw.select(*[_parse(F.col(f"_c{i}"), f).alias(f.name) for i, f in enumerate(fields)])
