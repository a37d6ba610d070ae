"""Reference SQL for the reconciliation jobs, for DuckDB."""

from ledgerloom.plans.close_sql import CLOSE_STEPS_SQL
from ledgerloom.plans.sheet_sql import REPORTED_STEPS_SQL

# The close steps and the reported-statement steps share one statement-line step.
RECON_STEPS_SQL = CLOSE_STEPS_SQL + ",\n" + REPORTED_STEPS_SQL.replace("\nwith sh", "\nsh", 1).replace(
    "sl as (select * from line_catalogue where catalogue = 'STATEMENT'),\n", "", 1
) + """
, rbl as (
  select period, entity, statement, line_code, cast(sum(amount_presentation) as decimal(20,4)) as reported
  from rs where line_code is not null group by all
),
comp as (
  select entity, period, statement_type as statement, line_code, amount_group as computed
  from tb where statement_type is not null and period in (select period from rbl)
),
j as (
  select coalesce(c.entity, r.entity) as entity, coalesce(c.period, r.period) as period,
         coalesce(c.statement, r.statement) as statement, coalesce(c.line_code, r.line_code) as line_code,
         cast(coalesce(c.computed, 0) as decimal(20,4)) as computed,
         cast(coalesce(r.reported, 0) as decimal(20,4)) as reported
  from comp c full outer join rbl r
    on c.entity = r.entity and c.period = r.period and c.statement = r.statement and c.line_code = r.line_code
),
cls as (
  select *, cast(computed - reported as decimal(20,4)) as difference,
         case when abs(computed - reported) <= 1 then 'tie'
              when abs(reported) <= 1 then 'reported_nil'
              when abs(computed) <= 1 then 'computed_nil'
              when abs(computed - reported) < 2000000 and abs(computed - reported) <= 0.005 * abs(reported) then 'rounding_fx'
              else 'classification' end as reason,
         case when abs(reported) <= 1 then null
              else 100.0 * cast(computed - reported as double) / cast(reported as double) end as pct
  from j
),
offs as (
  select x.entity, x.period, x.statement, x.line_code,
         arg_min(y.line_code, (coalesce(sl.line_order, 2147483647), y.line_code)) as offset_line
  from cls x
  join cls y on y.entity = x.entity and y.period = x.period and y.statement = x.statement
   and y.line_code <> x.line_code
   and round_even(y.difference, 0) = round_even(-x.difference, 0)
   and abs(y.difference + x.difference) <= greatest(1, 0.01 * abs(x.difference))
  left join sl on sl.line_code = y.line_code
  where x.reason = 'classification'
  group by all
),
recon as (
  select c.entity, c.period, c.statement, c.line_code, c.computed, c.reported, c.difference, c.pct, c.reason,
         o.offset_line
  from cls c left join offs o
    on o.entity = c.entity and o.period = c.period and o.statement = c.statement and o.line_code = c.line_code
)
"""

STATEMENT_RECONCILIATION_SQL = RECON_STEPS_SQL + "select * from recon"

RECON_SUMMARY_SQL = RECON_STEPS_SQL + """
, rc as (select r.*, sl.category_l1 from recon r left join sl on sl.line_code = r.line_code),
g as (
  select entity, period, statement,
         cast(count(*) as integer) as lines_compared,
         cast(count(*) filter (where reason = 'tie') as integer) as lines_tying,
         cast(count(*) filter (where reason <> 'tie') as integer) as lines_off,
         cast(coalesce(sum(abs(difference)) filter (where reason <> 'tie'), 0) as decimal(20,4)) as total_absolute_difference,
         cast(coalesce(max(abs(difference)) filter (where reason <> 'tie'), 0) as decimal(20,4)) as largest_difference,
         cast(coalesce(sum(computed) filter (where (statement = 'SCI' and category_l1 = 'INCOME')
              or (statement = 'SFP' and category_l1 = 'ASSETS')), 0) as decimal(20,4)) as computed_first,
         cast(coalesce(sum(reported) filter (where (statement = 'SCI' and category_l1 = 'INCOME')
              or (statement = 'SFP' and category_l1 = 'ASSETS')), 0) as decimal(20,4)) as reported_first,
         cast(coalesce(sum(computed) filter (where (statement = 'SCI' and category_l1 = 'EXPENSES')
              or (statement = 'SFP' and category_l1 = 'EQUITY AND LIABILITIES')), 0) as decimal(20,4)) as computed_second,
         cast(coalesce(sum(reported) filter (where (statement = 'SCI' and category_l1 = 'EXPENSES')
              or (statement = 'SFP' and category_l1 = 'EQUITY AND LIABILITIES')), 0) as decimal(20,4)) as reported_second
  from rc group by all
)
select entity, period, statement, lines_compared, lines_tying, lines_off,
       100.0 * lines_tying / lines_compared as pct_tying, total_absolute_difference, largest_difference,
       computed_first, reported_first, computed_second, reported_second,
       cast(computed_first - reported_first as decimal(20,4)) as first_gap,
       cast(computed_second - reported_second as decimal(20,4)) as second_gap
from g
"""

RECON_BY_LINE_SQL = RECON_STEPS_SQL + """
select statement, line_code, cast(count(*) as integer) as cells,
       cast(count(*) filter (where reason <> 'tie') as integer) as cells_off,
       cast(coalesce(sum(abs(difference)) filter (where reason <> 'tie'), 0) as decimal(20,4)) as absolute_difference,
       cast(coalesce(sum(difference) filter (where reason <> 'tie'), 0) as decimal(20,4)) as net_difference,
       coalesce(list_sort(list(distinct entity) filter (where reason <> 'tie')), []) as entities
from recon group by all
"""

RECON_MATRIX_SQL = RECON_STEPS_SQL + """
select entity, statement, period,
       cast(coalesce(sum(abs(difference)) filter (where reason <> 'tie'), 0) as decimal(20,4)) as abs_difference,
       cast(count(*) filter (where reason <> 'tie') as integer) as lines_off
from recon group by all
union all
select entity, statement, null,
       cast(coalesce(sum(abs(difference)) filter (where reason <> 'tie'), 0) as decimal(20,4)),
       cast(count(*) filter (where reason <> 'tie') as integer)
from recon group by entity, statement
"""

RECON_HEADLINE_SQL = RECON_STEPS_SQL + """
select 'overall' as level, null as reason, null as entity, null as statement, count(*) as cells,
       count(*) filter (where reason = 'tie') as ties,
       cast(coalesce(sum(abs(difference)), 0) as decimal(20,4)) as abs_difference
from recon
union all
select 'reason', reason, null, null, count(*), count(*) filter (where reason = 'tie'),
       cast(coalesce(sum(abs(difference)), 0) as decimal(20,4))
from recon group by reason
union all
select 'entity_statement', null, entity, statement, count(*), count(*) filter (where reason = 'tie'),
       cast(coalesce(sum(abs(difference)), 0) as decimal(20,4))
from recon group by entity, statement
"""

LARGEST_DIFFERENCES_SQL = RECON_STEPS_SQL + """
select cast(row_number() over (order by abs(difference) desc, entity, period, statement, line_code) as integer) as rank,
       entity, period, statement, line_code, difference, reason
from recon where reason <> 'tie'
"""
