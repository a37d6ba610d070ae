"""One ledger from the extracts of several entities' systems.

Each system delivers its entities' ledgers in its own shape: other column order, numbers
and dates as text, columns missing. Extracts lie in one folder per system, partitioned by
entity (``<system>/entity=<code>/``), so Spark reads a system's entities in one scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Columns of the ledger and their types.
LEDGER_COLUMNS = {
    "entry_no": "bigint",
    "entity": "string",
    "posting_date": "date",
    "document_type": "string",
    "document_no": "string",
    "external_document_no": "string",
    "transaction_no": "bigint",
    "gl_account_no": "string",
    "description": "string",
    "amount": "decimal(20,4)",
    "debit_amount": "decimal(20,4)",
    "credit_amount": "decimal(20,4)",
    "source_code": "string",
    "source_type": "string",
    "source_no": "string",
    "dimension_set_id": "bigint",
    "global_dimension_1_code": "string",
    "global_dimension_2_code": "string",
    "business_unit_code": "string",
    "ic_partner_code": "string",
    "user_id": "string",
    "reversed": "string",
    "reversed_by_entry_no": "bigint",
    "reversed_entry_no": "bigint",
    "loaded_at": "timestamp",
}


def _typed(name: str, found: str | None, wanted: str) -> Column:
    """A column in its ledger type. Text stays as it is; blank text in a column of another
    type is no value; a value that does not fit the type stops the load."""
    if found is None:
        return F.lit(None).cast(wanted).alias(name)
    value = F.col(name)
    if found == "string" and wanted != "string":
        value = F.when(F.trim(value) != "", F.trim(value))
    return value.cast(wanted).alias(name)


def conform(extract: DataFrame, columns: dict[str, str] = LEDGER_COLUMNS) -> DataFrame:
    """An extract with exactly the given columns, in their order and types. Columns that it
    lacks are NULL; further columns are left out."""
    found = dict(extract.dtypes)
    return extract.select(*[_typed(name, found.get(name), wanted) for name, wanted in columns.items()])


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """One system's extracts with their entity, whose code is always text."""
    found = spark.read.parquet(path).schema
    fields = [StructField(f.name, StringType() if f.name == "entity" else f.dataType) for f in found]
    return spark.read.schema(StructType(fields)).parquet(path)


def ledger_from_extracts(spark: SparkSession, paths: Iterable[str], columns: dict[str, str] = LEDGER_COLUMNS) -> DataFrame:
    """All rows of all systems' extracts as one typed ledger, copies included."""
    ledger = spark.createDataFrame([], ", ".join(f"{name} {wanted}" for name, wanted in columns.items()))
    for path in paths:
        ledger = ledger.unionByName(conform(read_extract(spark, path), columns))
    return ledger
