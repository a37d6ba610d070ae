"""Intake jobs: monthly trial-balance sheets into ledger entries, with the code
decisions, a load check and the one-month incremental load."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import intake, sheets
from ledgerloom.session import checkpoint_dir, materialize
from ledgerloom.sources.tables import Tables


class PackIntake:
    """The stages of one intake run over every pack in a folder's cell table.

    The sheet lines and the code assignments feed several branches; both are bounded
    by the packs' account rows (not by the ledger), so each is materialised once.
    """

    def __init__(self, tables: Tables):
        self.t = tables
        self.lines = materialize(intake.intake_lines(sheets.tb_sheet_lines(tables.workbook_cells)))
        self.loaded = sheets.tb_sheets_loaded(tables.workbook_cells)
        self._assignments: DataFrame | None = None

    def assignments(self) -> DataFrame:
        if self._assignments is None:
            observed = intake.observed_accounts(self.lines)
            codebook = intake.build_codebook(self.t.ledger_entries, self.t.gl_accounts, observed)
            reserved = intake.known_codes(self.t.ledger_entries, self.t.gl_accounts)
            self._assignments = materialize(intake.resolve_codes(observed, codebook, reserved=reserved))
        return self._assignments

    def movements(self) -> DataFrame:
        return intake.snapshot_movements(self.lines, self.assignments(), self.loaded)

    def entries(self) -> DataFrame:
        emitted = self.movements().filter("emitted")
        return intake.to_ledger_entries(emitted, self.t.ledger_entries, self.t.ledger_entries)


def _entry_store(spark: SparkSession, target: str | None) -> str:
    return target or f"{checkpoint_dir(spark)}/sheet-entries-{uuid.uuid4().hex}"


def pack_intake(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Ledger entries for every month loaded from the trial-balance sheets. They replace the
    loaded entity-months of the stored ledger ``target`` (by default a new one), which is
    returned as a whole."""
    run = PackIntake(Tables(spark, folder))
    return intake.store_entries(run.entries(), run.loaded, _entry_store(spark, target))


def code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One code decision per account-month of the intake, with counts."""
    run = PackIntake(Tables(spark, folder))
    return intake.code_audit(run.lines, run.assignments())


def load_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity-month: source totals against the re-accumulated movements."""
    run = PackIntake(Tables(spark, folder))
    return intake.load_check(run.lines, run.movements())


def one_month_load(spark: SparkSession, folder: str, period: str | None = None, target: str | None = None) -> DataFrame:
    """Ledger entries for one month (by default the latest pack's) such that the ledger's
    cumulative balances equal that month's sheets. They replace the month, for entities
    with a sheet, in the stored ledger ``target`` (by default a new one), which is returned
    as a whole."""
    t = Tables(spark, folder)
    cells = t.workbook_cells
    month = cells.agg(F.max("period").alias("period")) if period is None else spark.createDataFrame(
        [(period,)], "period string"
    )
    moves = intake.month_load(sheets.tb_sheet_lines(cells), t.ledger_entries, month)
    entries = intake.to_ledger_entries(moves, t.ledger_entries, t.ledger_entries, user="MONTH_LOAD")
    loaded = sheets.tb_sheets_loaded(cells).join(F.broadcast(month), "period", "left_semi")
    return intake.store_entries(entries, loaded, _entry_store(spark, target))


def accruals_from_cells(cells: DataFrame, ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """Monthly accrual movements from the accrual columns of the given cell table,
    with account codes matched to the ledger intake's decisions."""
    lines = materialize(intake.intake_lines(sheets.tb_sheet_lines(cells)))
    observed = intake.observed_accounts(lines)
    assignments = materialize(intake.resolve_codes(
        observed, intake.build_codebook(ledger, chart, observed), reserved=intake.known_codes(ledger, chart)
    ))
    accrual_rows = materialize(intake.resolve_accrual_codes(intake.accrual_lines(cells), assignments))
    return intake.accrual_movements(accrual_rows)


def accrual_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Accrual overlay movements, with releases, from sheets with an accrual column."""
    t = Tables(spark, folder)
    return accruals_from_cells(t.workbook_cells, t.ledger_entries, t.gl_accounts)
