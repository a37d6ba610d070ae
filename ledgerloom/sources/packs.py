"""Finding the monthly workbooks (packs) and the month each one reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Month words recognised in pack names, with their month numbers.
MONTH_WORDS = (
    ("january", 1), ("february", 2), ("march", 3), ("april", 4), ("may", 5), ("june", 6),
    ("july", 7), ("august", 8), ("september", 9), ("october", 10), ("november", 11), ("december", 12),
    ("jan", 1), ("feb", 2), ("mar", 3), ("apr", 4), ("jun", 6), ("jul", 7), ("aug", 8),
    ("sep", 9), ("sept", 9), ("oct", 10), ("nov", 11), ("dec", 12),
)
PACK_EXTENSIONS = (".xlsx", ".xlsm")
LOCK_PREFIX = "~$"


def file_name(path: str | Column) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(p, "/"), -1)


def period_from_name(name: Column) -> Column:
    """'YYYY-MM' from a pack name: the first month word with the first year 20xx, else
    a 'YYYY-MM' (or YYYY_MM, YYYY/M) pattern; NULL when neither is present."""
    lowered = F.lower(name)
    year = F.regexp_extract(lowered, r"(20\d{2})", 1)
    words = F.create_map(*[x for w, n in MONTH_WORDS for x in (F.lit(w), F.lit(n))])
    tokens = F.regexp_extract_all(lowered, F.lit("[a-z]+"), 0)
    months = F.filter(F.transform(tokens, lambda t: F.element_at(words, t)), lambda m: m.isNotNull())
    month = F.try_element_at(months, F.lit(1))
    by_word = F.when((year != "") & month.isNotNull(), F.format_string("%s-%02d", year, month))
    ym = F.regexp_extract(lowered, r"(20\d{2})[-_/](\d{1,2})(?!\d)", 0)
    ym_year = F.regexp_extract(lowered, r"(20\d{2})[-_/](\d{1,2})(?!\d)", 1)
    ym_month = F.regexp_extract(lowered, r"(20\d{2})[-_/](\d{1,2})(?!\d)", 2).cast("int")
    by_number = F.when((ym != "") & ym_month.between(1, 12), F.format_string("%s-%02d", ym_year, ym_month))
    return F.coalesce(by_word, by_number)


def pack_periods(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Packs among ``files``: workbook extensions only, lock files skipped, each with
    the period and month end its name gives; other columns are kept as they are."""
    name = file_name(path_col)
    lowered = F.lower(name)
    is_pack = F.lit(False)
    for ext in PACK_EXTENSIONS:
        is_pack = is_pack | lowered.endswith(ext)
    dated = files.filter(is_pack & ~name.startswith(LOCK_PREFIX)).withColumn("period", period_from_name(name))
    return dated.filter(F.col("period").isNotNull()).withColumn(
        "period_end", F.last_day(F.to_date(F.concat("period", F.lit("-01"))))
    )


def discover_packs(spark: SparkSession, folder: str) -> DataFrame:
    """Packs in a folder tree as (path, period, period_end), listed without reading
    their contents (the binary source prunes the unread content column)."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    return pack_periods(listing).select("path", "period", "period_end")
