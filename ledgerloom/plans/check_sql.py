"""Reference SQL for the data-quality and ledger-health jobs, for DuckDB."""

from ledgerloom.plans.close_sql import CLOSE_STEPS_SQL

CHECK_TB_BALANCES_SQL = """
with clean as (
  select distinct on (entity, entry_no) entity, posting_date, debit_amount, credit_amount
  from ledger_entries where not coalesce(lower(trim(reversed)) in ('true', 't', '1'), false)
),
spine as (
  select unnest(generate_series(min(date_trunc('month', posting_date)), max(date_trunc('month', posting_date)),
                                interval 1 month))::date as m from ledger_entries
),
firsts as (select entity, min(date_trunc('month', posting_date))::date as fm from clean group by all),
cum as (
  select f.entity, strftime(s.m, '%Y-%m') as period, sum(c.debit_amount) as debits, sum(c.credit_amount) as credits
  from firsts f join spine s on s.m >= f.fm
  join clean c on c.entity = f.entity and c.posting_date <= last_day(s.m)
  group by all
)
select entity, period, cast(debits as decimal(20,4)) as debits, cast(credits as decimal(20,4)) as credits,
       cast(debits - credits as decimal(20,4)) as difference
from cum where abs(debits - credits) > 1
"""

CHECK_UNMAPPED_ACCOUNTS_SQL = CLOSE_STEPS_SQL + """
, un as (
  select entity, account, period, amount_local from std_t where line_code is null and amount_local <> 0
  union all
  select entity, account, period, amount_local from d_t where line_code is null and amount_local <> 0
)
select row_number() over (order by abs(amount_local) desc, entity, account, period) as rank,
       entity, account, period, amount_local
from un
"""

CHECK_MAP_OVERLAPS_SQL = """
select a.entity, a.account, a.line_code as line_a, b.line_code as line_b,
       a.effective_from as from_a, a.effective_to as to_a, b.effective_from as from_b, b.effective_to as to_b
from account_map a join account_map b on a.entity = b.entity and a.account = b.account
where (b.effective_from > a.effective_from or (b.effective_from = a.effective_from and b.line_code > a.line_code))
  and b.effective_from <= a.effective_to and a.effective_from <= b.effective_to
"""

CHECK_JOURNALS_BALANCE_SQL = """
select journal_id, period,
       cast(sum(coalesce(debit_group, 0)) as decimal(20,4)) as debits,
       cast(sum(coalesce(credit_group, 0)) as decimal(20,4)) as credits,
       cast(sum(coalesce(debit_group, 0)) - sum(coalesce(credit_group, 0)) as decimal(20,4)) as difference
from manual_journals where input_type = 'ELIMINATION'
group by all
having abs(sum(coalesce(debit_group, 0)) - sum(coalesce(credit_group, 0))) > 1
"""

CHECK_RESERVE_MASKING_SQL = CLOSE_STEPS_SQL + """
select entity, period, reserve_group, unmapped_group from reserve where posted and abs(unmapped_group) > 1
"""

CHECK_ACCRUALS_NET_ZERO_SQL = """
with p as (select distinct entity, period from accrual_overlay)
select p.entity, p.period, cast(sum(o.accrual_local) as decimal(20,4)) as cumulative
from p join accrual_overlay o on o.entity = p.entity and o.period <= p.period
group by all
having abs(sum(o.accrual_local)) > 1
"""

LEDGER_NULL_KEYS_SQL = """
select 'entry_no' as column_name, entity, entry_no from ledger_entries where entry_no is null
union all select 'entity', entity, entry_no from ledger_entries where entity is null
union all select 'posting_date', entity, entry_no from ledger_entries where posting_date is null
union all select 'gl_account_no', entity, entry_no from ledger_entries where gl_account_no is null
union all select 'amount', entity, entry_no from ledger_entries where amount is null
"""

DUPLICATE_ENTRY_NUMBERS_SQL = """
select entity, entry_no, count(*) as rows, count(distinct l) = 1 as identical
from ledger_entries l
where entry_no is not null
group by entity, entry_no
having count(*) > 1
"""

DUPLICATE_MAP_STARTS_SQL = """
select entity, account, effective_from, count(*) as rows, list_sort(list_distinct(list(line_code))) as lines
from account_map group by all having count(*) > 1
"""

UNKNOWN_CONSOLIDATION_METHODS_SQL = """
select consolidation_method as value, count(*) as rows from entity_register
where consolidation_method is not null and consolidation_method not in ('Full', 'Equity', 'Sub-consolidated')
group by all
"""

ORPHAN_LEDGER_ACCOUNTS_SQL = """
select l.entity, l.gl_account_no, count(*) as entries
from ledger_entries l
where l.gl_account_no is not null and l.entity is not null
  and not exists (select 1 from gl_accounts g where g.entity = l.entity and g.gl_account_no = l.gl_account_no)
group by all
"""

LEDGER_FRESHNESS_SQL = """
with a as (select max(loaded_at) as as_of from ledger_entries),
l as (select entity, max(loaded_at) as latest from ledger_entries group by all)
select l.entity, l.latest,
       (epoch_us(a.as_of) - epoch_us(l.latest)) / 86400000000.0 as age_days,
       case when (epoch_us(a.as_of) - epoch_us(l.latest)) / 86400000000.0 > 30 then 'error'
            when (epoch_us(a.as_of) - epoch_us(l.latest)) / 86400000000.0 > 7 then 'warn' else 'pass' end as status
from l, a
"""

LATE_POSTINGS_SQL = """
with once as (select distinct on (entity, entry_no) * from ledger_entries),
late as (
  select * from once
  where loaded_at >= cast(last_day(posting_date) + interval 6 day as timestamptz)
)
select entity, strftime(posting_date, '%Y-%m') as period, count(*) as late_entries,
       cast(sum(abs(amount)) as decimal(20,4)) as late_abs_amount,
       min(loaded_at) as first_loaded, max(loaded_at) as last_loaded
from late group by all
"""

ENTITY_OWNERSHIP_CHAIN_SQL = """
with recursive walk(entity_code, path, nxt, in_cycle) as (
  select entity_code, [entity_code], parent_entity_code, false from entity_register
  union all
  select w.entity_code,
         case when list_contains(w.path, r.entity_code) then w.path else list_append(w.path, r.entity_code) end,
         case when list_contains(w.path, r.entity_code) then null else r.parent_entity_code end,
         list_contains(w.path, r.entity_code)
  from walk w join entity_register r on r.entity_code = w.nxt
  where not w.in_cycle
),
done as (
  select entity_code, path, in_cycle,
         row_number() over (partition by entity_code order by len(path) desc, in_cycle desc) as rn
  from walk
)
select entity_code,
       case when in_cycle then null else path[len(path)] end as ultimate_parent,
       case when in_cycle then null else cast(len(path) - 1 as integer) end as depth,
       path, in_cycle
from done where rn = 1
"""

IMPLIED_RATES_SQL = """
with r as (
  select e.functional_ccy as currency, strftime(d.posting_date, '%Y-%m') as period,
         cast(d.amount_group_supplied as double) / cast(d.net_debit_credit as double) as ratio
  from descriptive_entries d join entity_register e on e.entity_code = d.entity
  where e.functional_ccy <> 'EUR' and d.amount_group_supplied is not null and abs(d.net_debit_credit) > 1000
),
ranked as (
  select currency, period, ratio, count(*) over (partition by currency, period) as n,
         row_number() over (partition by currency, period order by ratio) - 1 as pos
  from r
)
select currency, period, cast(n as integer) as rows, ratio as implied_rate
from ranked where n >= 5 and pos = n // 2
"""

MAPPING_CHANGES_SQL = """
with s as (select distinct entity, account, line_code, effective_from, effective_to from account_map),
p as (
  select entity, account,
         lag(line_code) over w as old_line, line_code as new_line,
         lag(effective_from) over w as old_from, lag(effective_to) over w as old_to,
         effective_from as new_from, effective_to as new_to
  from s
  window w as (partition by entity, account order by effective_from, effective_to, line_code)
)
select entity, account, old_line, new_line, strftime(new_from, '%Y-%m') as change_period,
       old_from, old_to, new_from, new_to
from p where old_line is not null and old_line <> new_line
"""

CHART_MERGE_SQL = """
with latest as (
  select entity, gl_account_no, arg_max(description, (posting_date, entry_no)) as name
  from ledger_entries where gl_account_no is not null group by all
)
select entity, gl_account_no, name, account_type, income_balance, blocked, false as is_new from gl_accounts
union all
select l.entity, l.gl_account_no, trim(l.name), 'Posting', cast(null as varchar), 'false', true
from latest l
where not exists (select 1 from gl_accounts g where g.entity = l.entity and g.gl_account_no = l.gl_account_no)
"""
