"""Reference SQL for the streaming ledger jobs: the same results over the table read
in batch, for DuckDB."""

STREAMING_ENTRY_DEDUP_SQL = """
select distinct entry_no, entity, posting_date, gl_account_no, amount, reversed, loaded_at
from ledger_entries
"""

STREAMING_ACCOUNT_MOVEMENTS_SQL = """
with kept as (
  select distinct * from ledger_entries
  where not coalesce(lower(trim(reversed)) in ('true', 't', '1'), false)
)
select entity, gl_account_no, strftime(posting_date, '%Y-%m') as period,
       cast(sum(amount) as decimal(20,4)) as movement,
       cast(sum(debit_amount) as decimal(20,4)) as debits,
       cast(sum(credit_amount) as decimal(20,4)) as credits,
       count(*) as entries
from kept group by all
"""
