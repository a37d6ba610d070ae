"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money as stored in the ledger: 20 digits, 4 decimals.
MONEY = DecimalType(20, 4)
# Translated amounts keep the full product of a money amount and a rate.
GROUP_MONEY = DecimalType(30, 14)
# Exchange rates: group units per foreign unit.
RATE = DecimalType(16, 10)
TAX_RATE = DecimalType(7, 6)

# Lower-cased flag spellings that mean "yes" on a ledger row's reversed flag.
REVERSED_TRUE = ("true", "t", "1")
# Upper-cased spellings that mean "posted" on an elimination journal line.
POSTED_TRUE = ("Y", "YES", "TRUE", "T", "1")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Cast to money; decimal casts round half away from zero."""
    return col(c).cast(MONEY)


def group_money(c: str | Column) -> Column:
    return col(c).cast(GROUP_MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def norm_text(c: str | Column) -> Column:
    """NULL becomes '', runs of any Unicode white space become one blank,
    then trim and lower-case."""
    return F.lower(F.trim(F.regexp_replace(F.coalesce(col(c), F.lit("")), r"(?U)\s+", " ")))


def clean_label(c: str | Column) -> Column:
    """Trimmed, lower-cased label text used to match labels to lines."""
    return F.lower(F.trim(col(c)))


def is_reversed(c: str | Column = "reversed") -> Column:
    """True when the trimmed, lower-cased flag reads true, t or 1; NULL is not reversed."""
    return F.coalesce(F.lower(F.trim(col(c))).isin(*REVERSED_TRUE), F.lit(False))


def is_posted(c: str | Column = "posted") -> Column:
    """Journal lines count as posted when the flag is NULL or a yes-spelling."""
    flag = F.upper(F.trim(col(c)))
    return col(c).isNull() | flag.isin(*POSTED_TRUE)


def period_of(date_col: str | Column) -> Column:
    """'YYYY-MM' label of a date."""
    return F.date_format(col(date_col), "yyyy-MM")


def month_of_period(period_col: str | Column) -> Column:
    """First day of the month named by a 'YYYY-MM' label."""
    return F.to_date(F.concat(col(period_col), F.lit("-01")))


def period_end(period_col: str | Column) -> Column:
    """Last day of the month named by a 'YYYY-MM' label (leap-year aware)."""
    return F.last_day(month_of_period(period_col))


def hashed_code(prefix: str | Column, text: str | Column, digits: int = 10) -> Column:
    """prefix-XXXXXXXXXX: the first hex digits, upper case, of the MD5 of the raw text."""
    return F.concat(col(prefix), F.lit("-"), F.substring(F.upper(F.md5(col(text))), 1, digits))


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 over the key columns."""
    if len(cols) == 1:
        return F.md5(col(cols[0]).cast("string"))
    return F.md5(F.concat_ws("-", *[F.coalesce(col(c).cast("string"), F.lit("_null_")) for c in cols]))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when den is NULL or 0."""
    return F.when(col(den).isNull() | (col(den) == 0), F.lit(None).cast("double")).otherwise(
        col(num).cast("double") / col(den).cast("double")
    )


def column_index(letters: str | Column) -> Column:
    """Spreadsheet column letters to a 1-based index: A=1 ... Z=26, AA=27."""
    chars = F.split(F.upper(col(letters)), "")
    return F.aggregate(
        chars,
        F.lit(0),
        lambda acc, ch: acc * 26 + (F.ascii(ch) - 64),
    )
