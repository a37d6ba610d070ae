"""Loading the close's input tables from a folder of Parquet (or CSV) files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Tables of a close, by file stem.
TABLE_NAMES = (
    "ledger_entries",
    "descriptive_entries",
    "gl_accounts",
    "entity_register",
    "line_catalogue",
    "account_map",
    "fx_rates",
    "tax_rates",
    "accrual_overlay",
    "manual_journals",
    "budget_lines",
    "workbook_cells",
    "budget_cells",
    "budget_rules",
)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read one table. Parquet carries its own schema; headed CSV needs the declared
    one (no inference), and a header-only file gives an empty table."""
    if path.endswith(".csv"):
        if schema is None:
            raise ValueError("CSV tables need a declared schema")
        return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class Tables:
    """Lazy handle on the tables in one folder: ``Tables(spark, folder).ledger_entries``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def replaced(self, **frames: DataFrame) -> Tables:
        """The same tables with ``frames`` in place of those of their names."""
        other = Tables(self.spark, self.folder)
        other._cache = self._cache | frames
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, os.path.join(self.folder, f"{name}.parquet"))
        return self._cache[name]
