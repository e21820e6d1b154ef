"""Read landed catalogue CSV files into text records, by header name.

Each landed file is one row whose ``content`` holds the whole UTF-8 text.
The text is cut into RFC 4180 records and fields with JVM regular
expressions: a field that starts with a quote may hold commas, line breaks and
doubled quotes up to its closing quote; a quote inside any other field is text.
Nothing is typed or trimmed here. A file's records are produced by the task that holds the
file; every later step is distributed over records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.schemas import FEED_FIELDS

MAX_LENGTH = 2**31 - 1
BOM = "﻿"
# The text of one field: a quoted section, if it starts with a quote, then
# characters other than commas and line breaks. A quote further on is text, as is
# a CR not followed by LF. Possessive loops keep the regex engine's stack shallow.
TEXT = r'(?:"(?:[^"]++|"")*+"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD = rf"({TEXT}(?:,{TEXT})*+)(?:\r?\n|$)"
# The first record that isn't blank.
HEADER = rf"^(?:\r?\n)*+{RECORD}"
# The next records that aren't blank, with the blank lines before each. Cutting a text
# into such parts first spares a task the list of all records of a file.
PART_RECORDS = 1000
PART = rf"(?:(?:\r?\n)*+(?!\z){RECORD}){{1,{PART_RECORDS}}}+"
FIELD = rf"(?:^|(?<=,))({TEXT})"
# The inside of a field's quoted section, and what follows it.
QUOTED = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'


def _fields(record: Column) -> Column:
    """A record's fields without their quotes."""

    def unquoted(field: Column) -> Column:
        inside = F.regexp_replace(F.regexp_extract(field, QUOTED, 1), '""', '"')
        plain = ~field.startswith('"')
        return F.when(plain, field).otherwise(F.concat(inside, F.regexp_extract(field, QUOTED, 2)))

    return F.transform(F.regexp_extract_all(record, F.lit(FIELD), 1), unquoted)


def parts(files: DataFrame) -> DataFrame:
    """file, batch, header (array), part (from 0), lines: each file's text in parts of PART_RECORDS records."""
    content = F.col("content")
    text = F.when(content.startswith(BOM), F.substring(content, 2, MAX_LENGTH)).otherwise(content)
    headed = files.select(
        "file", "batch", text.alias("text"), _fields(F.regexp_extract(text, HEADER, 1)).alias("header")
    )
    found = F.regexp_extract_all(F.col("text"), F.lit(PART), 0)
    return headed.select("file", "batch", "header", F.posexplode(found).alias("part", "lines"))


def records(files: DataFrame) -> DataFrame:
    """file, batch, record, fields (array of field text), header (array).

    Blank lines are skipped; the first non-blank record is the header and
    data records are numbered from 1. A record's row carries its file's header,
    never the whole text, so memory and work stay in proportion to the file.
    """
    lines = F.filter(F.regexp_extract_all(F.col("lines"), F.lit(RECORD), 1), lambda r: r != "")
    numbered = F.transform(
        lines, lambda line, i: F.struct((F.col("part") * PART_RECORDS + i).alias("record"), line.alias("line"))
    )
    exploded = parts(files).select("file", "batch", "header", F.inline(numbered))
    return exploded.where(F.col("record") > 0).select(
        "file", "batch", "record", _fields(F.col("line")).alias("fields"), "header"
    )


def scan(files: DataFrame) -> DataFrame:
    """One row per data record: file, batch, record and the six catalogue fields.

    Fields are taken by exact header name; a missing cell gives ''; a file
    whose header lacks ``type`` gives NULL type.
    """
    recs = records(files)

    def pick(name: str):
        pos = F.array_position(F.col("header"), name)
        value = F.coalesce(F.try_element_at(F.col("fields"), pos.cast("int")), F.lit(""))
        return F.when(pos > 0, value).alias(name)

    return recs.select("file", "batch", "record", *[pick(n) for n in FEED_FIELDS])
