"""Reconciliation jobs: computed statements against the reported workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import reconcile as rec
from ledgerloom.operators import sheets
from ledgerloom.operators.close import Close
from ledgerloom.session import materialize
from ledgerloom.sources import exports
from ledgerloom.sources.files import export_report
from ledgerloom.sources.tables import Tables


def statement_reconciliation(spark: SparkSession, folder: str, min_entities: int = 3) -> DataFrame:
    """Cell-by-cell comparison of the entity trial balance with reported statements.

    Both sides are bounded by statement cells (entities x months x lines), and the
    reported side and the compared cells each feed several branches (the offset
    self-join, the summaries), so each is materialised once.
    """
    t = Tables(spark, folder)
    reported = materialize(sheets.reported_by_line(
        sheets.reported_statements(t.workbook_cells, t.line_catalogue, t.entity_register, min_entities), t.line_catalogue
    ))
    computed = rec.computed_side(Close(t).trial_balance())
    compared = materialize(rec.compare_cells(computed, rec.reported_side(reported), t.line_catalogue))
    return rec.name_offsets(compared, t.line_catalogue)


def recon_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity, period and statement reconciliation summary."""
    return rec.recon_summary(statement_reconciliation(spark, folder), Tables(spark, folder).line_catalogue)


def recon_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation per statement line."""
    return rec.recon_by_line(statement_reconciliation(spark, folder))


def recon_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation differences by entity and statement across periods."""
    return rec.recon_matrix(statement_reconciliation(spark, folder))


def recon_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Headline reconciliation figures."""
    return rec.recon_headline(statement_reconciliation(spark, folder))


def largest_differences(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """Worklist of differences, largest first."""
    return rec.largest_differences(statement_reconciliation(spark, folder), k)


def write_reconciliation(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Write the detail and the summary as headed CSV folders under ``out_dir``."""
    detail = statement_reconciliation(spark, folder)
    summary = rec.recon_summary(detail, Tables(spark, folder).line_catalogue)
    return {
        "detail": export_report(detail, f"{out_dir}/recon_detail", "csv"),
        "summary": export_report(summary, f"{out_dir}/recon_summary", "csv"),
    }


def reconcile_exports(spark: SparkSession, folder: str, exports_folder: str, statements: dict[str, str],
                      min_entities: int = 3) -> DataFrame:
    """Reported statements against computed statements read from export files
    (:func:`ledgerloom.sources.exports.read_exports`), classified as in
    :func:`statement_reconciliation`; for when the marts are only available as files."""
    t = Tables(spark, folder)
    reported = materialize(sheets.reported_by_line(
        sheets.reported_statements(t.workbook_cells, t.line_catalogue, t.entity_register, min_entities), t.line_catalogue
    ))
    computed = exports.read_exports(spark, exports_folder, statements).select(
        "entity", "period", "statement", "line_code", F.col("amount").alias("computed")
    )
    compared = materialize(rec.compare_cells(computed, rec.reported_side(reported), t.line_catalogue))
    return rec.name_offsets(compared, t.line_catalogue)
