"""Reading statement exports that arrive in mixed encodings.

Computed statements are exchanged as CSV files that may be UTF-8 (with or without a
byte-order mark), UTF-16 (with a mark, or without one so that every other byte is NUL) or
Latin-1, each with a header of its own. A first pass over the lines finds each file's
encoding and header, and whether a quoted text runs over several lines. Files that agree in
all three are read together by Spark's CSV reader, which splits large ones. Only UTF-16 files
and those with line breaks in quotes are parsed from start to end by one task each, row by
row.
"""

from __future__ import annotations

import csv
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import MONEY

# Header names (lower-cased) of the fields read from an export.
DEFAULT_FIELDS = {"entity": "entity", "period": "period", "line": "line_code", "amount": "amount_group"}


def parse_amount(text: Column) -> Column:
    """Money from text: thousands separators and blanks removed; blank is 0; text
    that is no number gives NULL."""
    cleaned = F.regexp_replace(F.coalesce(text, F.lit("")), r"[,\s]", "")
    return F.when(cleaned == "", F.lit(0).cast(MONEY)).otherwise(cleaned.try_cast(MONEY))


def export_kinds(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Files of ``folder`` that can be read together: (encoding, header, unbroken, paths).
    ``header`` holds the bytes of the first line; ``unbroken`` is false if a quoted text runs
    over several lines. Files without text are left out."""
    reader = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = reader.text(folder).where(F.length("value") > 0).select(
        F.col("_metadata.file_path").alias("path"), "value", place.alias("place")
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    files = lines.groupBy("path").agg(
        F.min_by(F.col("value").cast("binary"), "place").alias("header"),
        F.bool_or(F.contains("value", F.lit("\0"))).alias("wide"),
        F.bool_and(F.is_valid_utf8("value")).alias("valid"),
        F.bool_and(quotes % 2 == 0).alias("even"),
    )
    first = F.hex(F.substring("header", 1, 2))
    encoding = (
        F.when((first == "FEFF") | F.col("wide") & first.startswith("00"), "UTF-16BE")
        .when((first == "FFFE") | F.col("wide"), "UTF-16LE")
        .when(F.col("valid"), "UTF-8")
        .otherwise("ISO-8859-1")
    )
    unbroken = F.col("even") & ~encoding.startswith("UTF-16")
    return files.groupBy(encoding.alias("encoding"), "header", unbroken.alias("unbroken")).agg(
        F.collect_list("path").alias("paths")
    )


def _header_names(header: bytes, encoding: str) -> list[str]:
    # A UTF-16 line may end in half of its line break.
    whole = len(header) // 2 * 2 if encoding.startswith("UTF-16") else len(header)
    text = bytes(header[:whole]).decode(encoding, "replace").strip("\ufeff\0\r\n")
    return [name.strip().lower() for name in next(csv.reader([text]), [])]


def _plain_path(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _as_path(uri: str) -> str:
    """A listed file's address as a path that names this file alone."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(uri))


def read_exports(spark: SparkSession, folder: str, statements: dict[str, str],
                 fields: dict[str, str] | None = None) -> DataFrame:
    """Statement exports in ``folder`` as (entity, period, statement, line, amount).

    ``statements`` maps a statement name to the prefix of its export files or of the
    folder holding them (for example ``{"SCI": "entity_income_statement"}``). Rows without an entity or a line,
    or with an amount that is no number, are skipped; a blank amount counts 0.
    Amounts are summed per (entity, period, statement, line).
    """
    names = {**DEFAULT_FIELDS, **(fields or {})}
    base = F.element_at(F.split("path", "/"), -1)
    parent = F.element_at(F.split("path", "/"), -2)
    statement = F.lit(None).cast("string")
    for name, prefix in statements.items():
        statement = F.when(base.startswith(prefix) | parent.startswith(prefix), F.lit(name)).otherwise(statement)

    rows = spark.createDataFrame([], "path string, entity string, period string, line string, amount string")
    for kind in export_kinds(spark, folder).collect():
        columns = _header_names(kind.header, kind.encoding)
        reader = spark.read.schema(", ".join(f"c{i} string" for i in range(len(columns)))).option("header", True)
        reader = reader.option("encoding", kind.encoding).option("multiLine", not kind.unbroken).option("escape", '"')
        found = reader.csv([_as_path(path) for path in kind.paths])
        picked = [
            (F.trim(f"c{columns.index(names[key])}") if names[key] in columns else F.lit(None).cast("string")).alias(key)
            for key in ("entity", "period", "line", "amount")
        ]
        rows = rows.unionByName(found.select(_plain_path(F.col("_metadata.file_path")).alias("path"), *picked))
    rows = rows.select("entity", "period", statement.alias("statement"), F.col("line").alias("line_code"),
                       parse_amount(F.col("amount")).alias("amount"))
    kept = rows.filter(
        (F.coalesce("entity", F.lit("")) != "") & (F.coalesce("line_code", F.lit("")) != "")
        & F.col("amount").isNotNull() & F.col("statement").isNotNull()
    )
    return kept.groupBy("entity", "period", "statement", "line_code").agg(F.sum("amount").cast(MONEY).alias("amount"))
