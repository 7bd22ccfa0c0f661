"""CSV files of any size, written and read without losing a value.

Spark reads a CSV file in parallel only if each record is one line. Here line breaks inside
values are written as ``\\n`` and ``\\r`` (and ``\\`` as ``\\b``), so every record is a line, and any
number of tasks can read one file. Null is ``\\N`` and empty text ``\\E``, so no field is ever
empty and the two stay apart. Numbers and timestamps are written in full, to the last digit.
"""

from __future__ import annotations

import os
import shutil
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.storage import hadoop_fs, list_files, qualified

NULL, EMPTY = r"\N", r"\E"
#: Characters with their written forms; the backslash comes first in writing and last in reading.
ESCAPES = [("\\", r"\b"), ("\n", r"\n"), ("\r", r"\r")]
_OPTIONS = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False}


def _encode(value: Column) -> Column:
    text = value.cast("string")
    coded = text
    for character, written in ESCAPES:
        coded = F.replace(coded, F.lit(character), F.lit(written))
    return F.when(text.isNull(), NULL).when(text == "", EMPTY).otherwise(coded)


def _decode(coded: Column) -> Column:
    text = coded
    for character, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(character))
    return F.when(coded == NULL, None).when(coded == EMPTY, "").otherwise(text)


def write_coded(rows: DataFrame, folder: str) -> str:
    """Write ``rows`` as CSV files with headers, in parallel, replacing ``folder``; returns it."""
    coded = rows.select(*[_encode(F.col(c)).alias(c) for c in rows.columns])
    coded.write.mode("overwrite").options(**_OPTIONS).csv(folder)
    return folder


def write_archive(rows: DataFrame, folder: str) -> str:
    """As ``write_coded``, but a single file; returns its path.

    In a mounted folder, many tasks write the file: once the sizes of all parts are known, each
    part is copied to its own place in it. Elsewhere one task writes it row by row.
    """
    spark = rows.sparkSession
    if not qualified(spark, folder).startswith("file:"):
        return f"{folder}/{list_files(spark, write_coded(rows.coalesce(1), folder))[0][0]}"
    parts = sorted(list_files(spark, write_coded(rows, folder)))
    mounted = qualified(spark, folder).removeprefix("file:")
    header = spark.read.text(f"{folder}/{parts[0][0]}", lineSep="\n").first()[0]
    skip = len(header.encode()) + 1
    ends = accumulate((size - skip for _, size in parts), initial=skip)
    whole = f"{mounted}/archive.csv"
    with open(whole, "wb") as file:
        file.write(f"{header}\n".encode())

    def place(part: tuple[str, int]) -> None:
        with open(os.path.join(mounted, part[0]), "rb") as source, open(whole, "r+b") as target:
            source.seek(skip)
            target.seek(part[1])
            shutil.copyfileobj(source, target, 1 << 20)

    places = [(name, start) for (name, _), start in zip(parts, ends)]
    spark.sparkContext.parallelize(places, len(places)).foreach(place)
    for name, _ in parts:  # written above
        fs, path = hadoop_fs(spark, f"{folder}/{name}")
        fs.delete(path, False)
    return f"{folder}/archive.csv"


def read_coded(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows of a file or folder with the columns and types of ``schema``, read in parallel.

    Columns are found by the names in the file's header. Raises ``ValueError`` if one is missing.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    lines = spark.read.options(**_OPTIONS).csv(path)
    missing = [f.name for f in schema if f.name not in lines.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return lines.select(*[_decode(F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema])
