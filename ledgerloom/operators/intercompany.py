"""Intercompany matching: what one group company claims against what the other owes.

Both sides of a pair are booked in different ledgers. Balances are kept per partner
named on the entries, translated like every other balance, and laid side by side per
(period, creditor, debtor), so the group can eliminate what agrees and clear the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT, CloseConfig
from ledgerloom.functions.expressions import money, period_end
from ledgerloom.operators.close import translate
from ledgerloom.operators.ledger import last_month, ledger_balances
from ledgerloom.sources.stored import replace_groups

RECEIVABLE_LINE = "intercompany_receivable"
PAYABLE_LINE = "intercompany_payable"
# Who wrote a stored journal: people, or the elimination of matched balances.
BY_HAND, BY_MATCHING = "hand", "matching"


def intercompany_matching(
    entries: DataFrame,
    account_map: DataFrame,
    catalogue: DataFrame,
    entities: DataFrame,
    fx_rates: DataFrame,
    cfg: CloseConfig = DEFAULT,
    tolerance: int = 1,
) -> DataFrame:
    """Receivable and payable of every pair of companies at each month end.

    Entries without a partner code take no part. Balances in a month without a rate are
    left out; a side without a balance is 0. Partners that keep no ledger, and companies
    that name themselves, stay in. ``matched`` tells whether the sides differ by at most
    ``tolerance`` in group currency.
    """
    partner = F.trim("ic_partner_code")
    named = entries.filter(partner != "").withColumn("partner", partner)
    balances = ledger_balances(named, by=["partner"], through=last_month(entries, "posting_date"))
    translated = translate(balances, account_map, catalogue, entities, fx_rates, cfg, keep=["partner"])
    claims = F.col("line_code") == RECEIVABLE_LINE
    sides = translated.filter(F.col("line_code").isin(RECEIVABLE_LINE, PAYABLE_LINE) & F.col("amount_group").isNotNull())
    pairs = sides.groupBy(
        "period",
        F.when(claims, F.col("entity")).otherwise(F.col("partner")).alias("creditor"),
        F.when(claims, F.col("partner")).otherwise(F.col("entity")).alias("debtor"),
    ).agg(
        money(F.coalesce(F.sum(F.when(claims, F.col("amount_group"))), F.lit(0))).alias("receivable_group"),
        money(F.coalesce(F.sum(F.when(~claims, F.col("amount_group"))), F.lit(0))).alias("payable_group"),
    )
    difference = money(F.col("receivable_group") - F.col("payable_group"))
    return pairs.withColumn("difference", difference).withColumn("matched", F.abs("difference") <= tolerance)


def elimination_journals(matching: DataFrame, entities: DataFrame) -> DataFrame:
    """Journal lines that eliminate what two fully consolidated companies agree on.

    ``matching`` is the result of :func:`intercompany_matching`. The companies agree on the
    amount nearer to 0 if both sides have the same sign; the rest stays as a difference to
    clear. Each journal debits the payable and credits the receivable, or the other way
    round for a negative balance. Balances are cumulative and a journal counts in its own
    month only, so each month eliminates the whole amount. A journal keeps its id from run to run.
    """
    full = entities.filter(F.col("consolidation_method") == "Full").select("entity_code").distinct()
    receivable, payable = F.col("receivable_group"), F.col("payable_group")
    agreed = (
        matching.filter(((receivable > 0) & (payable > 0)) | ((receivable < 0) & (payable < 0)))
        .join(full.withColumnRenamed("entity_code", "creditor"), "creditor", "left_semi")
        .join(full.withColumnRenamed("entity_code", "debtor"), "debtor", "left_semi")
        .withColumn("size", F.least(F.abs(receivable), F.abs(payable)))
    )
    pair = F.md5(F.concat(F.md5("creditor"), F.md5("debtor")))
    lines = F.array(
        F.struct(F.lit(PAYABLE_LINE).alias("line_code"), (receivable > 0).alias("is_debit")),
        F.struct(F.lit(RECEIVABLE_LINE).alias("line_code"), (receivable < 0).alias("is_debit")),
    )
    return agreed.select(
        F.concat(F.lit("IC-"), "period", F.lit("-"), pair).alias("journal_id"),
        "period", "creditor", "debtor", "size", F.inline(lines),
    ).select(
        "journal_id", "period", "creditor", "debtor", "line_code",
        F.lit("SFP").alias("statement_type"),
        money(F.when(F.col("is_debit"), F.col("size")).otherwise(0)).alias("debit_group"),
        money(F.when(F.col("is_debit"), 0).otherwise(F.col("size"))).alias("credit_group"),
    )


def store_journals(journals: DataFrame, store: str, written: str = BY_HAND) -> None:
    """Make ``journals`` all the journals in ``store`` that were ``written`` this way; the
    others stay."""
    origin = journals.sparkSession.range(1).select(F.lit(written).alias("written"))
    replace_groups(journals.withColumn("written", F.lit(written)), store, origin, ("written",))


def store_eliminations(eliminations: DataFrame, store: str) -> None:
    """Write ``eliminations`` to the journals in ``store`` as posted elimination journals of
    the whole group, in place of those of an earlier run."""
    store_journals(
        eliminations.select(
            "journal_id",
            F.lit("ELIMINATION").alias("input_type"),
            "period",
            period_end("period").alias("posting_date"),
            F.lit("ALL").alias("entity"),
            "line_code", "statement_type", "debit_group", "credit_group",
            F.lit("Y").alias("posted"),
            F.concat_ws(" ", F.lit("Owed to"), "creditor", F.lit("by"), "debtor").alias("description"),
        ),
        store,
        BY_MATCHING,
    )
