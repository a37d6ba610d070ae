"""Workbook jobs: trial-balance sheets, rate sheets and reported statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import sheets
from ledgerloom.sources.tables import Tables


def tb_sheet_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Year-to-date balances from every trial-balance sheet."""
    return sheets.tb_sheet_balances(Tables(spark, folder).workbook_cells)


def fx_rate_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Closing and average rates from every rates sheet."""
    return sheets.fx_rate_intake(Tables(spark, folder).workbook_cells)


def reported_statements(spark: SparkSession, folder: str, min_entities: int = 3) -> DataFrame:
    """Long reported statement rows from every statement sheet."""
    t = Tables(spark, folder)
    return sheets.reported_statements(t.workbook_cells, t.line_catalogue, t.entity_register, min_entities)


def reported_by_line(spark: SparkSession, folder: str, min_entities: int = 3) -> DataFrame:
    """Reported amounts per period, entity, statement and line."""
    t = Tables(spark, folder)
    return sheets.reported_by_line(reported_statements(spark, folder, min_entities), t.line_catalogue)


def statement_matrix(spark: SparkSession, folder: str, min_entities: int = 3) -> DataFrame:
    """Reported rows with entity amounts, row total and stated total."""
    t = Tables(spark, folder)
    rows = reported_statements(spark, folder, min_entities)
    return sheets.statement_matrix(t.workbook_cells, rows, t.entity_register, min_entities)


def check_cross_foot(spark: SparkSession, folder: str, min_entities: int = 3) -> DataFrame:
    """Reported rows that do not cross-foot to the stated total."""
    return sheets.check_cross_foot(statement_matrix(spark, folder, min_entities))


def check_unmapped_labels(spark: SparkSession, folder: str, min_entities: int = 3) -> DataFrame:
    """Reported labels that match no statement line."""
    return sheets.check_unmapped_labels(reported_statements(spark, folder, min_entities))


def check_extract_coverage(spark: SparkSession, folder: str, min_entities: int = 3) -> DataFrame:
    """Per period and statement, what the extract found."""
    t = Tables(spark, folder)
    return sheets.check_extract_coverage(t.workbook_cells, reported_statements(spark, folder, min_entities))


def check_statement_totals(spark: SparkSession, folder: str, min_entities: int = 3) -> DataFrame:
    """Reported detail rows against the stated totals."""
    t = Tables(spark, folder)
    rows = reported_statements(spark, folder, min_entities)
    return sheets.check_statement_totals(t.workbook_cells, rows, t.entity_register, t.line_catalogue, min_entities)
