"""Reference SQL for the close jobs, for an independent check in DuckDB.

Each constant computes one job's result over views named after the tables. The SQL
is written the naive way: every entry is joined to every later month end and summed,
so it shares nothing with the window-based Spark plans it checks.
"""

# Shared steps: cleaned ledger, month spines, cumulative balances, mapping,
# translation, accruals, close rows at line grain, tax, reserve and net profit.
CLOSE_STEPS_SQL = """
with
clean as (
  select distinct on (entity, entry_no) entity, entry_no, gl_account_no as account, posting_date,
         amount, debit_amount, credit_amount
  from ledger_entries
  where not coalesce(lower(trim(reversed)) in ('true', 't', '1'), false)
),
spine as (
  select unnest(generate_series(min(date_trunc('month', posting_date)),
                                max(date_trunc('month', posting_date)), interval 1 month))::date as m
  from ledger_entries
),
keys as (
  select entity, account, min(date_trunc('month', posting_date))::date as fm from clean group by all
),
bal as (
  select k.entity, k.account, strftime(s.m, '%Y-%m') as period, last_day(s.m) as period_end,
         cast(sum(c.amount) as decimal(20,4)) as amount_local
  from keys k
  join spine s on s.m >= k.fm
  join clean c on c.entity = k.entity and c.account = k.account and c.posting_date <= last_day(s.m)
  group by all
),
sl as (select * from line_catalogue where catalogue = 'STATEMENT'),
rp as (
  select currency, period,
         max(rate_to_group) filter (where rate_type = 'CLOSING') as closing,
         max(rate_to_group) filter (where rate_type = 'AVERAGE') as average
  from fx_rates group by all
),
std as (
  select b.entity, b.account, b.period, b.period_end, m.line_code, sl.statement_type, sl.category_l1,
         coalesce(sl.sign_multiplier, 1) as sgn, b.amount_local,
         cast(b.amount_local * coalesce(sl.sign_multiplier, 1) as decimal(20,4)) as amount_presentation,
         cast(case when e.functional_ccy = 'EUR' then 1
                   when m.line_code is null then 1
                   when sl.statement_type = 'SFP' then rp.closing
                   when sl.statement_type = 'SCI' then rp.average end as decimal(16,10)) as rate
  from bal b
  left join account_map m on m.entity = b.entity and m.account = b.account
       and b.period_end between m.effective_from and m.effective_to
  left join sl on sl.line_code = m.line_code
  left join entity_register e on e.entity_code = b.entity
  left join rp on rp.currency = e.functional_ccy and rp.period = b.period
),
std_t as (
  select *, cast(amount_presentation * rate as decimal(30,14)) as amount_group from std
),
d_rows as (
  select entity, entity || '-' || substr(upper(md5(description)), 1, 10) as account, description,
         posting_date, net_debit_credit, amount_group_supplied
  from descriptive_entries
  where description is not null and trim(description) <> ''
),
d_spine as (
  select unnest(generate_series(min(date_trunc('month', posting_date)),
                                max(date_trunc('month', posting_date)), interval 1 month))::date as m
  from descriptive_entries
),
d_keys as (
  select entity, account, description, min(date_trunc('month', posting_date))::date as fm from d_rows group by all
),
d_bal as (
  select k.entity, k.account, k.description, strftime(s.m, '%Y-%m') as period, last_day(s.m) as period_end,
         cast(sum(r.net_debit_credit) as decimal(20,4)) as amount_local,
         cast(coalesce(sum(r.amount_group_supplied), 0) as decimal(20,4)) as amount_group_supplied,
         bool_or(r.amount_group_supplied is null) as has_unsupplied,
         sum(case when r.amount_group_supplied is null then r.net_debit_credit else 0 end) as local_unsupplied
  from d_keys k
  join d_spine s on s.m >= k.fm
  join d_rows r on r.entity = k.entity and r.description = k.description and r.posting_date <= last_day(s.m)
  group by all
),
d_std as (
  select b.*, m.line_code, sl.statement_type, sl.category_l1, coalesce(sl.sign_multiplier, 1) as sgn,
         cast(case when e.functional_ccy = 'EUR' then 1
                   when m.line_code is null then 1
                   when sl.statement_type = 'SFP' then rp.closing
                   when sl.statement_type = 'SCI' then rp.average end as decimal(16,10)) as rate
  from d_bal b
  left join account_map m on m.entity = b.entity and m.account = b.account
       and b.period_end between m.effective_from and m.effective_to
  left join sl on sl.line_code = m.line_code
  left join entity_register e on e.entity_code = b.entity
  left join rp on rp.currency = e.functional_ccy and rp.period = b.period
),
d_t as (
  select *, cast(amount_local * sgn as decimal(20,4)) as amount_presentation,
         cast((amount_group_supplied + coalesce(local_unsupplied * rate, 0)) as decimal(30,14)) as group_dp,
         cast((amount_group_supplied + coalesce(local_unsupplied * rate, 0)) * sgn as decimal(30,14)) as amount_group
  from d_std
),
a_spine as (
  select unnest(generate_series(min(strptime(period || '-01', '%Y-%m-%d')),
                                max(strptime(period || '-01', '%Y-%m-%d')), interval 1 month))::date as m
  from accrual_overlay
),
a_keys as (
  select entity, account, description, min(strptime(period || '-01', '%Y-%m-%d'))::date as fm
  from accrual_overlay group by all
),
a_bal as (
  select k.entity, k.account, k.description, strftime(s.m, '%Y-%m') as period, last_day(s.m) as period_end,
         cast(sum(o.accrual_local) as decimal(20,4)) as amount_local
  from a_keys k
  join a_spine s on s.m >= k.fm
  join accrual_overlay o on o.entity = k.entity and o.account = k.account and o.description = k.description
       and o.period <= strftime(s.m, '%Y-%m')
  group by all
),
a_t as (
  select b.entity, b.account, b.description, b.period, m.line_code, sl.statement_type, sl.category_l1,
         sl.sign_multiplier as sgn, b.amount_local,
         cast(round(b.amount_local * sl.sign_multiplier, 4) as decimal(20,4)) as amount_presentation,
         cast(round(b.amount_local * sl.sign_multiplier *
              coalesce(case when e.functional_ccy = 'EUR' then 1
                            when sl.statement_type = 'SFP' then rp.closing
                            when sl.statement_type = 'SCI' then rp.average end, 1), 4) as decimal(20,4)) as amount_group
  from a_bal b
  join account_map m on m.entity = b.entity and m.account = b.account
       and b.period_end between m.effective_from and m.effective_to
  join sl on sl.line_code = m.line_code
  left join entity_register e on e.entity_code = b.entity
  left join rp on rp.currency = e.functional_ccy and rp.period = b.period
),
close_rows as (
  select entity, period, line_code, statement_type, category_l1, sgn, amount_presentation as amount_local,
         amount_group from std_t
  union all
  select entity, period, line_code, statement_type, category_l1, sgn, amount_presentation, amount_group from d_t
  union all
  select entity, period, line_code, statement_type, category_l1, sgn, amount_presentation,
         cast(amount_group as decimal(30,14)) from a_t
),
lg as (
  select entity, period, line_code, statement_type, category_l1, sgn,
         sum(amount_local) as amount_local, cast(sum(amount_group) as decimal(30,14)) as amount_group
  from close_rows group by all
),
tr as (select entity, period, max(tax_rate) as tax_rate from tax_rates group by all),
tax_base as (
  select entity, period,
         sum(case when category_l1 = 'INCOME' and line_code <> 'taxation' then amount_local else 0 end)
       - sum(case when category_l1 = 'EXPENSES' and line_code <> 'taxation' then amount_local else 0 end) as pbt_local,
         case when count(case when category_l1 in ('INCOME', 'EXPENSES') and line_code <> 'taxation'
                              then amount_group end) = 0 then null else
           cast(coalesce(sum(case when category_l1 = 'INCOME' and line_code <> 'taxation' then amount_group end), 0)
              - coalesce(sum(case when category_l1 = 'EXPENSES' and line_code <> 'taxation' then amount_group end), 0)
              as decimal(30,14)) end as pbt_group,
         coalesce(sum(case when line_code = 'taxation' then amount_local end), 0) as booked_local,
         cast(coalesce(sum(case when line_code = 'taxation' then amount_group end), 0) as decimal(30,14)) as booked_group
  from lg where statement_type = 'SCI' group by all
),
tax as (
  select b.entity, b.period, cast(t.tax_rate as decimal(7,6)) as tax_rate,
         cast(b.pbt_local as decimal(20,4)) as pbt_local,
         cast(b.pbt_group as decimal(20,4)) as pbt_group,
         cast(b.booked_local as decimal(20,4)) as booked_local,
         cast(b.booked_group as decimal(20,4)) as booked_group,
         cast(b.pbt_local * t.tax_rate as decimal(20,4)) as charge_local,
         cast(b.pbt_group * t.tax_rate as decimal(20,4)) as charge_group,
         cast(b.pbt_local * t.tax_rate - b.booked_local as decimal(20,4)) as top_up_local,
         cast(b.pbt_group * t.tax_rate - b.booked_group as decimal(20,4)) as top_up_group
  from tax_base b join tr t on t.entity = b.entity and t.period = b.period
),
reserve as (
  select entity, period,
         cast(sum(amount_group * sgn) as decimal(20,4)) as reserve_group,
         cast(-sum(amount_group * sgn) as decimal(20,4)) as negated_group,
         cast(coalesce(sum(case when line_code is null then amount_group * sgn end), 0) as decimal(20,4)) as unmapped_group,
         coalesce(abs(cast(sum(amount_group * sgn) as decimal(20,4))) > 0.005, false) as posted
  from lg group by all
),
np as (
  select p.entity, p.period, 'net_profit' as line_code,
         cast(coalesce(s.np_local, 0) - coalesce(t.top_up_local, 0) as decimal(20,4)) as net_profit_local,
         cast(coalesce(s.np_group, 0) - coalesce(t.top_up_group, 0) as decimal(20,4)) as net_profit_group
  from (select distinct entity, period from lg) p
  left join (
    select entity, period,
           sum(case when category_l1 = 'INCOME' then amount_local when category_l1 = 'EXPENSES' then -amount_local else 0 end) as np_local,
           sum(case when category_l1 = 'INCOME' then amount_group when category_l1 = 'EXPENSES' then -amount_group else 0 end) as np_group
    from lg where statement_type = 'SCI' and line_code is not null group by all
  ) s on s.entity = p.entity and s.period = p.period
  left join tax t on t.entity = p.entity and t.period = p.period
),
tb_parts as (
  select entity, period, line_code, cast(amount_local as decimal(20,4)) as amount_local, amount_group from lg
  union all select entity, period, 'taxation', top_up_local, top_up_group from tax
  union all select entity, period, 'tax_recoverable', -top_up_local, -top_up_group from tax
  union all select entity, period, 'translation_reserve', 0, reserve_group from reserve where posted
  union all select entity, period, line_code, net_profit_local, net_profit_group from np
),
tb as (
  select p.entity, p.period, p.line_code, sl.statement_type, e.region,
         cast(sum(p.amount_local) as decimal(20,4)) as amount_local,
         cast(sum(p.amount_group) as decimal(20,4)) as amount_group
  from tb_parts p
  left join sl on sl.line_code = p.line_code
  left join entity_register e on e.entity_code = p.entity
  group by all
)
"""

TRANSLATED_BALANCES_SQL = CLOSE_STEPS_SQL + """
select entity, account, period, line_code, statement_type, amount_local, amount_presentation, rate, amount_group
from std_t
"""

DESCRIPTIVE_BALANCES_SQL = CLOSE_STEPS_SQL + """
select entity, account, description, period, amount_local, amount_group_supplied, has_unsupplied from d_bal
"""

ACCRUAL_BALANCES_SQL = CLOSE_STEPS_SQL + """
select entity, account, description, period, line_code, statement_type, amount_local, amount_presentation, amount_group
from a_t
"""

COMPUTED_TAX_SQL = CLOSE_STEPS_SQL + "select * from tax"

TRANSLATION_RESERVE_SQL = CLOSE_STEPS_SQL + "select * from reserve"

NET_PROFIT_SQL = CLOSE_STEPS_SQL + "select * from np"

ENTITY_BALANCE_SHEET_SQL = CLOSE_STEPS_SQL + """
select tb.entity, tb.period, tb.region, tb.line_code, sl.line_label, sl.category_l1, sl.category_l2, sl.line_order,
       tb.amount_local, tb.amount_group
from tb join sl on sl.line_code = tb.line_code
where sl.statement_type = 'SFP'
"""

ENTITY_INCOME_STATEMENT_SQL = CLOSE_STEPS_SQL + """
, eb as (
  select entity, line_code, period, max(amount_budget_group) as budget
  from budget_lines where budget_level = 'ENTITY' group by all
)
select tb.entity, tb.period, tb.line_code, sl.line_label, sl.category_l1, sl.line_order,
       tb.amount_local as actual_local, tb.amount_group as actual_group,
       cast(eb.budget as decimal(20,4)) as budget,
       cast(tb.amount_group - eb.budget as decimal(20,4)) as variance,
       case when eb.budget is null or eb.budget = 0 then null
            else cast(tb.amount_group - eb.budget as double) / cast(eb.budget as double) end as variance_ratio
from tb join sl on sl.line_code = tb.line_code
left join eb on eb.entity = tb.entity and eb.line_code = tb.line_code and eb.period = tb.period
where sl.statement_type = 'SCI'
"""

GROUP_STEPS_SQL = CLOSE_STEPS_SQL + """
, tbp as (select distinct period from tb),
subs as (
  select tb.period, tb.line_code, tb.statement_type, tb.amount_group as amount, 'subsidiaries' as part
  from tb join entity_register e on e.entity_code = tb.entity
  where e.consolidation_method = 'Full'
),
elim as (
  select j.period, j.line_code, j.statement_type,
         cast((coalesce(j.debit_group, 0) - coalesce(j.credit_group, 0)) * coalesce(sl.sign_multiplier, 1) as decimal(20,4)) as amount,
         'eliminations' as part
  from manual_journals j left join sl on sl.line_code = j.line_code
  where j.input_type = 'ELIMINATION'
    and (j.posted is null or upper(trim(j.posted)) in ('Y', 'YES', 'TRUE', 'T', '1'))
    and j.period in (select period from tbp)
),
assoc as (
  select period,
         case upper(trim(treatment_code)) when 'SHARE_OF_PROFIT' then 'share_of_assoc_profit'
                                          when 'INVESTMENT' then 'investment_in_associate' end as line_code,
         amount_group
  from manual_journals where input_type = 'ASSOCIATE'
),
pickup as (
  select p.period, a.line_code,
         case when a.line_code = 'share_of_assoc_profit' then 'SCI' else 'SFP' end as statement_type,
         cast(sum(a.amount_group) as decimal(20,4)) as amount, 'equity_pickup' as part
  from tbp p join assoc a on a.period <= p.period
  where a.line_code is not null
  group by all
),
parts as (
  select * from subs union all select * from elim union all select * from pickup
),
gtb as (
  select period, line_code, statement_type,
         cast(coalesce(sum(amount) filter (where part = 'subsidiaries'), 0) as decimal(20,4)) as subsidiaries,
         cast(coalesce(sum(amount) filter (where part = 'eliminations'), 0) as decimal(20,4)) as eliminations,
         cast(coalesce(sum(amount) filter (where part = 'equity_pickup'), 0) as decimal(20,4)) as equity_pickup,
         cast(coalesce(sum(amount), 0) as decimal(20,4)) as total
  from parts where line_code is not null group by all
)
"""

GROUP_TRIAL_BALANCE_SQL = GROUP_STEPS_SQL + "select * from gtb"

GROUP_INCOME_STATEMENT_SQL = GROUP_STEPS_SQL + """
select g.period, g.line_code, sl.line_label, sl.category_l1, sl.line_order,
       g.subsidiaries, g.eliminations, g.equity_pickup, g.total
from gtb g join sl on sl.line_code = g.line_code
where g.statement_type = 'SCI'
"""

GROUP_BALANCE_SHEET_SQL = GROUP_STEPS_SQL + """
select g.period, g.line_code, sl.line_label, sl.category_l1, sl.category_l2, sl.line_order,
       g.subsidiaries, g.eliminations, g.equity_pickup, g.total
from gtb g join sl on sl.line_code = g.line_code
where g.statement_type = 'SFP'
"""

SUBCONSOLIDATION_SQL = CLOSE_STEPS_SQL + """
, heads as (select entity_code from entity_register where consolidation_method = 'Sub-consolidated'),
members as (
  select entity_code, functional_ccy from entity_register
  where entity_code in (select entity_code from heads) or parent_entity_code in (select entity_code from heads)
)
select 'SUBGROUP' as entity, m.functional_ccy, s.period, s.line_code,
       cast(sum(s.amount_local) as decimal(20,4)) as amount_local,
       cast(sum(s.amount_presentation) as decimal(20,4)) as amount_presentation,
       cast(sum(s.amount_group) as decimal(30,14)) as amount_group
from std_t s join members m on m.entity_code = s.entity
group by all
"""

MANAGEMENT_PL_SQL = CLOSE_STEPS_SQL + """
, rl as (select line_code, presentation_sign, line_order from line_catalogue where catalogue = 'REPORT'),
chart as (select distinct entity, gl_account_no, report_line_code from gl_accounts where report_line_code is not null),
tb_lines as (
  select s.period, c.report_line_code as line_code, s.amount_group * rl.presentation_sign as amount
  from std_t s
  join chart c on c.entity = s.entity and c.gl_account_no = s.account
  join rl on rl.line_code = c.report_line_code
  where s.statement_type = 'SCI'
),
adj as (
  select period, line_code, amount_group as amount from manual_journals
  where input_type = 'PL_ADJUSTMENT' and line_code in (select line_code from rl)
),
actual as (
  select period, line_code, sum(amount) as actual from (select * from tb_lines union all select * from adj) group by all
),
periods as (select distinct period from actual),
prov as (
  select period, line_code, sum(amount_group) as provision_sum from manual_journals
  where input_type = 'BAD_DEBT_PROVISION' and entity in (select entity_code from entity_register)
  group by all
),
gb as (
  select line_code, period, max(amount_budget_group) as budget from budget_lines
  where budget_level = 'GROUP' group by all
),
out as (
  select p.period, rl.line_code, rl.line_order,
         cast(coalesce(a.actual, 0) as decimal(20,4)) as gross,
         cast(-pr.provision_sum as decimal(20,4)) as provision,
         gb.budget
  from periods p cross join rl
  left join actual a on a.period = p.period and a.line_code = rl.line_code
  left join prov pr on pr.period = p.period and pr.line_code = rl.line_code
  left join gb on gb.period = p.period and gb.line_code = rl.line_code
)
select period, line_code, line_order, gross, provision,
       cast(gross + coalesce(provision, 0) as decimal(20,4)) as net,
       cast(budget as decimal(20,4)) as budget,
       cast(gross + coalesce(provision, 0) - coalesce(budget, 0) as decimal(20,4)) as variance,
       case when budget is null or budget = 0 then null
            else cast(gross + coalesce(provision, 0) - coalesce(budget, 0) as double) / cast(budget as double) end as variance_ratio,
       cast(null as decimal(20,4)) as prior_year
from out
"""

ACCOUNT_TRIAL_BALANCE_SQL = CLOSE_STEPS_SQL + """
, acc_rows as (
  select entity, account, period, line_code, rate, amount_local, cast(null as decimal(30,14)) as group_dp from std_t
  union all
  select entity, account, period, line_code, rate, amount_local, group_dp from d_t
),
per_acc as (
  select r.entity, r.period, r.account, max(r.amount_local) as amount_local, max(r.group_dp) as group_dp,
         max(r.rate) as rate, max(r.line_code) as line_code, max(sl.line_label) as line_label
  from acc_rows r left join sl on sl.line_code = r.line_code
  group by all
),
acc as (
  select entity, account, period, sum(amount_local) as accruals_local from a_bal group by all
),
names as (select entity, gl_account_no, max(trim(name)) as account_name from gl_accounts group by all)
select p.entity, p.period, p.account, n.account_name, p.line_code, p.line_label, p.rate,
       cast(p.amount_local as decimal(20,4)) as amount_local,
       cast(coalesce(a.accruals_local, 0) as decimal(20,4)) as accruals_local,
       cast(p.amount_local + coalesce(a.accruals_local, 0) as decimal(20,4)) as after_accruals_local,
       cast(p.amount_local * coalesce(p.rate, 1) as decimal(20,4)) as amount_group,
       cast(coalesce(a.accruals_local, 0) * coalesce(p.rate, 1) as decimal(20,4)) as accruals_group,
       cast(case when p.group_dp is not null then p.group_dp + coalesce(a.accruals_local, 0) * coalesce(p.rate, 1)
                 else (p.amount_local + coalesce(a.accruals_local, 0)) * coalesce(p.rate, 1) end as decimal(20,4))
         as after_accruals_group,
       coalesce(a.accruals_local, 0) <> 0 as has_accrual
from per_acc p
left join acc a on a.entity = p.entity and a.account = p.account and a.period = p.period
left join names n on n.entity = p.entity and n.gl_account_no = p.account
"""

PRESENTATION_ORDER_SQL = CLOSE_STEPS_SQL + """
, stmt as (
  select sl.statement_type, tb.entity, tb.period, tb.line_code, sl.line_order, tb.amount_group
  from tb join sl on sl.line_code = tb.line_code
)
select row_number() over (order by statement_type, entity, period, line_order nulls last, line_code) as position,
       statement_type, entity, period, line_code, amount_group
from stmt
"""

ENTITY_DIMENSION_SQL = """
select md5(entity_code) as entity_key, entity_code, entity_name, functional_ccy, consolidation_method,
       parent_entity_code, is_active, region
from entity_register
"""

STATEMENT_LINE_DIMENSION_SQL = """
select md5(line_code) as line_key, line_code, statement_type, sign_multiplier, line_order, category_l1,
       category_l2, category_l3, line_label, tb_category
from line_catalogue where catalogue = 'STATEMENT'
"""

ENTITY_TRIAL_BALANCE_SQL = CLOSE_STEPS_SQL + "select * from tb"

# The close from the earliest posting month of the entries loaded since the start of
# the latest extract's month.
RESTATED_CLOSE_SQL = CLOSE_STEPS_SQL + """
, since as (select date_trunc('month', max(loaded_at)) as s from ledger_entries),
rf as (
  select min(strftime(posting_date, '%Y-%m')) as restated_from
  from ledger_entries, since where loaded_at >= since.s
)
select tb.*, rf.restated_from from tb, rf where tb.period >= rf.restated_from
"""

# Receivables and payables per pair, from the entries that name a partner.
INTERCOMPANY_MATCHING_SQL = """
with named as (
  select distinct entity, entry_no, trim(ic_partner_code) as partner, gl_account_no as account, posting_date, amount
  from ledger_entries
  where trim(ic_partner_code) <> '' and not coalesce(lower(trim(reversed)) in ('true', 't', '1'), false)
),
months as (
  select last_day(cast(unnest(generate_series(min(date_trunc('month', posting_date)),
                  max(date_trunc('month', posting_date)), interval 1 month)) as date)) as e from ledger_entries
),
bal as (
  select n.entity, n.partner, n.account, m.e, sum(n.amount) as amount
  from months m join named n on n.posting_date <= m.e group by all
),
rate as (
  select currency, period, max(rate_to_group) as r from fx_rates where rate_type = 'CLOSING' group by all
),
priced as (
  select strftime(b.e, '%Y-%m') as period, a.line_code, b.entity, b.partner,
         b.amount * l.sign_multiplier * case when c.functional_ccy = 'EUR' then 1 else r.r end as g
  from bal b
  join account_map a on a.entity = b.entity and a.account = b.account and b.e between a.effective_from and a.effective_to
  join line_catalogue l on l.line_code = a.line_code and l.catalogue = 'STATEMENT'
  left join entity_register c on c.entity_code = b.entity
  left join rate r on r.currency = c.functional_ccy and r.period = strftime(b.e, '%Y-%m')
  where a.line_code in ('intercompany_receivable', 'intercompany_payable')
),
pairs as (
  select period, case when line_code = 'intercompany_receivable' then entity else partner end as creditor,
         case when line_code = 'intercompany_receivable' then partner else entity end as debtor,
         cast(coalesce(sum(g) filter (where line_code = 'intercompany_receivable'), 0) as decimal(20,4)) as receivable_group,
         cast(coalesce(sum(g) filter (where line_code = 'intercompany_payable'), 0) as decimal(20,4)) as payable_group
  from priced where g is not null group by all
)
select *, cast(receivable_group - payable_group as decimal(20,4)) as difference,
       abs(receivable_group - payable_group) <= 1 as matched
from pairs
"""

# The close by calendar year. In-year amounts are summed entry by entry; the steps after the
# balances repeat those above on them.
FISCAL_YEAR_CLOSE_SQL = CLOSE_STEPS_SQL + """
, y_bal as (
  select 'ledger' as source, b.entity, b.account, b.period, b.period_end, b.amount_local, b.amount_local as unsupplied, 0 as supplied,
         coalesce(sum(c.amount), 0) as y_local, coalesce(sum(c.amount), 0) as y_unsupplied, 0 as y_supplied
  from bal b left join clean c on c.entity = b.entity and c.account = b.account
       and c.posting_date between date_trunc('year', b.period_end) and b.period_end
  group by b.entity, b.account, b.period, b.period_end, b.amount_local
  union all
  select 'codeless', b.entity, b.account, b.period, b.period_end, b.amount_local, b.local_unsupplied, b.amount_group_supplied,
         coalesce(sum(r.net_debit_credit), 0),
         coalesce(sum(case when r.amount_group_supplied is null then r.net_debit_credit end), 0),
         coalesce(sum(r.amount_group_supplied), 0)
  from d_bal b left join d_rows r on r.entity = b.entity and r.description = b.description
       and r.posting_date between date_trunc('year', b.period_end) and b.period_end
  group by b.entity, b.account, b.period, b.period_end, b.amount_local, b.local_unsupplied, b.amount_group_supplied
  union all
  select 'accrual', b.entity, b.account, b.period, b.period_end, b.amount_local, b.amount_local, 0,
         coalesce(sum(o.accrual_local), 0), coalesce(sum(o.accrual_local), 0), 0
  from a_bal b left join accrual_overlay o on o.entity = b.entity and o.account = b.account and o.description = b.description
       and o.period <= b.period and left(o.period, 4) = left(b.period, 4)
  group by b.entity, b.account, b.description, b.period, b.period_end, b.amount_local
),
y_rows as (
  select b.source, b.entity, b.period, m.line_code, sl.statement_type, sl.category_l1, coalesce(sl.sign_multiplier, 1) as sgn,
         case when sl.statement_type = 'SCI' then y_local else amount_local end as l,
         case when sl.statement_type = 'SCI' then y_unsupplied else unsupplied end as u,
         cast(case when sl.statement_type = 'SCI' then y_supplied else supplied end as decimal(20,4)) as g,
         cast(case when e.functional_ccy = 'EUR' or m.line_code is null then 1
              when sl.statement_type = 'SFP' then coalesce(rp.closing, case when source = 'accrual' then 1 end)
              when sl.statement_type = 'SCI' then coalesce(rp.average, case when source = 'accrual' then 1 end) end as decimal(16,10)) as rate
  from y_bal b
  left join account_map m on m.entity = b.entity and m.account = b.account
       and b.period_end between m.effective_from and m.effective_to
  left join sl on sl.line_code = m.line_code
  left join entity_register e on e.entity_code = b.entity
  left join rp on rp.currency = e.functional_ccy and rp.period = b.period
  where source <> 'accrual' or sl.line_code is not null
),
y_lines as (
  select entity, period, line_code, statement_type, category_l1, sgn, sum(cast(l * sgn as decimal(20,4))) as amount_local,
         cast(sum(case when source = 'accrual' then cast(cast(u * sgn as decimal(20,4)) * rate as decimal(20,4))
                       when source = 'codeless' then cast(g * sgn + coalesce(cast(u * sgn as decimal(20,4)) * rate, 0) as decimal(30,14))
                       else cast(cast(u * sgn as decimal(20,4)) * rate as decimal(30,14)) end) as decimal(30,14)) as amount_group
  from y_rows group by all
),
y_sums as (
  select entity, period,
         sum(case when line_code = 'taxation' then 0 when category_l1 = 'INCOME' then amount_local else -amount_local end) as pbt_l,
         case when count(case when line_code <> 'taxation' then amount_group end) > 0 or count(case when line_code <> 'taxation' then 1 end) = 0 then
           coalesce(sum(case when line_code = 'taxation' then 0 when category_l1 = 'INCOME' then amount_group else -amount_group end), 0) end as pbt_g,
         coalesce(sum(amount_local) filter (where line_code = 'taxation'), 0) as tax_l,
         coalesce(sum(amount_group) filter (where line_code = 'taxation'), 0) as tax_g
  from y_lines where statement_type = 'SCI' group by all
),
y_tax as (
  select s.entity, s.period, cast(cast(pbt_l as decimal(20,4)) * cast(tax_rate as decimal(7,6)) - tax_l as decimal(20,4)) as l,
         cast(cast(pbt_g as decimal(28,12)) * cast(tax_rate as decimal(7,6)) - tax_g as decimal(20,4)) as g
  from y_sums s join tr on tr.entity = s.entity and tr.period = s.period
),
y_profit as (
  select p.entity, p.period, cast(coalesce(pbt_l - tax_l, 0) - coalesce(t.l, 0) as decimal(20,4)) as l,
         cast(coalesce(coalesce(pbt_g, 0) - tax_g, 0) - coalesce(t.g, 0) as decimal(20,4)) as g, t.l as top_l, t.g as top_g
  from (select distinct entity, period from y_lines) p
  left join y_sums s on s.entity = p.entity and s.period = p.period
  left join y_tax t on t.entity = p.entity and t.period = p.period
),
y_ends as (
  select * from y_profit qualify row_number() over (partition by entity, left(period, 4) order by period desc) = 1
),
y_parts as (
  select entity, period, line_code, amount_local, amount_group from y_lines
  union all select entity, period, 'taxation', l, g from y_tax
  union all select entity, period, 'tax_recoverable', -l, -g from y_tax
  union all select p.entity, p.period, 'retained_earnings', e.l, e.g
    from y_profit p join y_ends e on e.entity = p.entity and left(e.period, 4) < left(p.period, 4)
  union all select p.entity, p.period, 'tax_recoverable', -e.top_l, -e.top_g
    from y_profit p join y_ends e on e.entity = p.entity and left(e.period, 4) < left(p.period, 4) and e.top_l is not null
),
y_reserve as (
  select entity, period, cast(sum(case when sl.sign_multiplier = -1 then -amount_group else amount_group end) as decimal(20,4)) as g
  from y_parts p left join sl on sl.line_code = p.line_code group by all having abs(g) > 0.005
),
y_tb as (
  select entity, period, line_code, sum(l) as l, sum(g) as g from (
    select entity, period, line_code, amount_local as l, amount_group as g from y_parts where line_code is not null
    union all select entity, period, 'translation_reserve', 0, g from y_reserve
    union all select entity, period, 'net_profit', l, g from y_profit) group by all
)
select t.entity, t.period, t.line_code, sl.statement_type, cast(t.l as decimal(20,4)) as amount_local,
       cast(t.g as decimal(20,4)) as amount_group, cast(b.g as decimal(20,4)) as prior_year_group
from y_tb t left join sl on sl.line_code = t.line_code
left join y_tb b on b.entity = t.entity and b.line_code = t.line_code
     and b.period = (cast(left(t.period, 4) as int) - 1) || substr(t.period, 5)
"""

# Two journal lines for every pair of fully consolidated companies whose sides agree in sign.
INTERCOMPANY_ELIMINATIONS_SQL = "with matching as (" + INTERCOMPANY_MATCHING_SQL + """),
agreed as (
  select *, case when abs(receivable_group) < abs(payable_group) then receivable_group else payable_group end as amount
  from matching
  where receivable_group * payable_group > 0
    and creditor in (select entity_code from entity_register where consolidation_method = 'Full')
    and debtor in (select entity_code from entity_register where consolidation_method = 'Full')
),
lines as (
  select *, 'intercompany_payable' as line_code, amount as debit from agreed
  union all
  select *, 'intercompany_receivable', -amount from agreed
)
select 'IC-' || period || '-' || md5(md5(creditor) || md5(debtor)) as journal_id, period, creditor, debtor, line_code,
       'SFP' as statement_type, cast(greatest(debit, 0) as decimal(20,4)) as debit_group,
       cast(greatest(-debit, 0) as decimal(20,4)) as credit_group
from lines
"""

# Every month summed twice: from all entries, and from those loaded by its close.
RESTATEMENT_IMPACT_SQL = CLOSE_STEPS_SQL + """
, loads as (
  select entity, entry_no, min(loaded_at at time zone 'UTC') as loaded_at from ledger_entries group by all
),
closed as (
  select s.entity, s.account, s.period, sum(c.amount) as amount
  from bal s
  join clean c on c.entity = s.entity and c.account = s.account and c.posting_date <= s.period_end
  join loads l on l.entity = c.entity and l.entry_no = c.entry_no and l.loaded_at < s.period_end + interval 6 day
  group by all
),
lines as (
  select s.entity, s.period, s.line_code, s.rate,
         cast(sum(coalesce(c.amount, 0) * s.sgn) as decimal(20,4)) as closed_local,
         cast(sum(s.amount_presentation) as decimal(20,4)) as current_local
  from std_t s left join closed c on c.entity = s.entity and c.account = s.account and c.period = s.period
  group by all
)
select entity, period, line_code, closed_local, current_local,
       cast(closed_local * rate as decimal(20,4)) as closed_group,
       cast(current_local * rate as decimal(20,4)) as current_group,
       cast(cast(current_local * rate as decimal(20,4)) - cast(closed_local * rate as decimal(20,4)) as decimal(20,4))
         as change_group
from lines where closed_local <> current_local
"""

# Each account's balance beside the one of the month before, priced at both months' rates.
BALANCE_BRIDGE_SQL = CLOSE_STEPS_SQL + """
, pairs as (
  select s.entity, s.line_code, s.period, coalesce(s.amount_group, 0) as closing, coalesce(s.rate, 0) as rate,
         cast(coalesce(p.amount_local, 0) * s.sgn as decimal(20,4)) as held, s.amount_presentation,
         coalesce(cast(case when e.functional_ccy = 'EUR' or s.line_code is null then 1
                            when s.statement_type = 'SFP' then r.closing
                            when s.statement_type = 'SCI' then r.average end as decimal(16,10)), 0) as old_rate
  from std_t s
  left join bal p on p.entity = s.entity and p.account = s.account and last_day(p.period_end + 1) = s.period_end
  left join entity_register e on e.entity_code = s.entity
  left join rp r on r.currency = e.functional_ccy
       and r.period = strftime(date_trunc('month', s.period_end) - interval 1 month, '%Y-%m')
),
parts as (
  select entity, line_code, period, 0 as opening, closing, (amount_presentation - held) * rate as postings,
         held * (rate - old_rate) as exchange
  from pairs
  union all
  select entity, line_code, strftime(period_end + 1, '%Y-%m'), coalesce(amount_group, 0), 0, 0, 0
  from std_t where period < (select max(period) from std_t)
),
sums as (
  select entity, line_code, period, sum(opening) as o, sum(postings) as p, sum(exchange) as x, sum(closing) as c
  from parts group by all
)
select entity, line_code, period, cast(o as decimal(20,4)) as opening_group, cast(p as decimal(20,4)) as postings_group,
       cast(c - o - p - x as decimal(20,4)) as reclassified_group, cast(x as decimal(20,4)) as exchange_group,
       cast(c as decimal(20,4)) as closing_group
from sums
"""

# Management lines by department: every entry is priced in each later month.
REVENUE_STREAMS_SQL = CLOSE_STEPS_SQL + """
, departments as (
  select distinct entity, entry_no, nullif(trim(global_dimension_1_code), '') as stream from ledger_entries
),
rl as (select line_code, presentation_sign from line_catalogue where catalogue = 'REPORT'),
chart as (select distinct entity, gl_account_no, report_line_code from gl_accounts where report_line_code is not null),
balances as (
  select c.entity, c.account, s.m, d.stream, sum(c.amount) as amount
  from clean c
  join departments d on d.entity = c.entity and d.entry_no = c.entry_no
  join spine s on c.posting_date <= last_day(s.m)
  group by all
),
parts as (
  select t.period, c.report_line_code as line_code, b.stream,
         cast(b.amount * t.sgn * rl.presentation_sign as decimal(20,4)) * t.rate as amount
  from std t
  join balances b on b.entity = t.entity and b.account = t.account and last_day(b.m) = t.period_end
  join chart c on c.entity = t.entity and c.gl_account_no = t.account
  join rl on rl.line_code = c.report_line_code
  where t.statement_type = 'SCI'
  union all
  select period, line_code, null, amount_group from manual_journals
  where input_type = 'PL_ADJUSTMENT' and line_code in (select line_code from rl)
),
gross as (select period, line_code, cast(sum(amount) as decimal(20,4)) as gross from parts group by all),
streams as (select period, line_code, stream, cast(sum(amount) as decimal(20,4)) as amount from parts group by all)
select s.*, cast(s.amount as double) / nullif(cast(g.gross as double), 0) as share
from streams s join gross g using (period, line_code)
where s.amount <> 0
"""
