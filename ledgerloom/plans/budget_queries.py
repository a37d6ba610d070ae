"""Budget intake jobs over a folder's cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import budget
from ledgerloom.session import materialize
from ledgerloom.sources.files import publish_if_valid
from ledgerloom.sources.tables import Tables


def budget_from_cells(cells: DataFrame, catalogue: DataFrame, rules: DataFrame | None = None,
                      aliases: DataFrame | None = None) -> tuple[DataFrame, dict]:
    """Entity (and, with pooling rules, group) budget rows from the budget sheets of
    ``cells``, with the checks that gate their publication."""
    mtd = materialize(budget.budget_months(cells, aliases=aliases))
    entity_rows = budget.entity_budget(mtd, catalogue)
    group_rows = budget.group_budget(mtd, rules) if rules is not None else None
    rows = entity_rows if group_rows is None else entity_rows.unionByName(group_rows)
    return rows, budget.budget_checks(mtd, entity_rows, catalogue, group_rows, rules)


def budget_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Budget rows as they would be published: empty when an error-level check fails."""
    t = Tables(spark, folder)
    rows, checks = budget_from_cells(t.workbook_cells, t.line_catalogue)
    return budget.publishable(rows, checks)


def publish_budget(spark: SparkSession, folder: str, target: str, dry_run: bool = False) -> DataFrame:
    """Write the budget to ``target`` unless a check blocks it; returns the check counts."""
    t = Tables(spark, folder)
    rows, checks = budget_from_cells(t.workbook_cells, t.line_catalogue)
    return publish_if_valid(rows, checks, target, dry_run)
