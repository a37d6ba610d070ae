"""Reference SQL for the workbook jobs, for DuckDB over the cell table."""

TB_SHEET_BALANCES_SQL = r"""
with words(word, role) as (values
  ('account no', 'code'), ('g/l no.', 'code'), ('code', 'code'), ('description', 'description'),
  ('account name', 'description'), ('amount', 'amount'), ('debit', 'debit'), ('credit', 'credit'),
  ('accruals', 'accrual'), ('net amount', 'netted')),
hc as (
  select c.path, c.sheet, c.row, c.col, w.role
  from workbook_cells c join words w on lower(trim(c.text)) = w.word
  where c.sheet like 'TB %' and c.row <= 12 and c.col <= 14 and c.kind = 's'
),
hr as (
  select path, sheet, min(row) as header_row from (
    select path, sheet, row from hc group by all
    having bool_or(role = 'description') and bool_or(role in ('amount', 'debit', 'credit', 'netted'))
  ) group by all
),
roles as (
  select h.path, h.sheet, h.header_row, c.role, min(c.col) as col
  from hr h join hc c on c.path = h.path and c.sheet = h.sheet and c.row = h.header_row group by all
),
acc as (select path, sheet, bool_or(role = 'accrual') as has_acc from roles group by all),
tagged as (
  select c.*, r.role from workbook_cells c
  join roles r on r.path = c.path and r.sheet = c.sheet and r.col = c.col
  where c.row > r.header_row
),
body as (
  select path, period, sheet, row,
    max(case when role = 'code' then case when kind = 's' then text
                                          when kind = 'n' then regexp_replace(cast(number as varchar), '\.0+$', '') end end) as code_text,
    max(case when role = 'description' then text end) as description,
    max(case when role = 'amount' and kind in ('n', 'f') then number end) as amount,
    max(case when role = 'debit' and kind in ('n', 'f') then number end) as debit,
    max(case when role = 'credit' and kind in ('n', 'f') then number end) as credit,
    max(case when role = 'netted' and kind in ('n', 'f') then number end) as netted
  from tagged group by all
)
select b.path, substr(b.sheet, 4) as entity, b.period, nullif(trim(b.code_text), '') as source_code,
       lower(trim(regexp_replace(coalesce(b.description, ''), '[\s\pZ\x0B\x{85}]+', ' ', 'g'))) as norm_description,
       cast(sum(case when amount is not null then amount
                     when debit is not null or credit is not null then coalesce(debit, 0) - coalesce(credit, 0)
                     when a.has_acc then 0 else netted end) as decimal(20,4)) as ytd_local
from body b join acc a on a.path = b.path and a.sheet = b.sheet
where trim(description) <> '' and lower(trim(description)) not like 'total%'
  and lower(trim(description)) not like 'period%'
  and (amount is not null or debit is not null or credit is not null or netted is not null)
group by all
"""

FX_RATE_INTAKE_SQL = """
with r as (select * from workbook_cells where sheet = 'Rates'),
heads as (
  select path, row, col, upper(trim(text)) as currency from r
  where row <= 12 and kind = 's' and regexp_full_match(upper(trim(text)), '[A-Z]{3}')
),
hr as (select path, min(row) as header_row from (select path, row from heads group by all having count(*) >= 3) group by all),
cc as (select h.path, h.header_row, c.col, c.currency from hr h join heads c on c.path = h.path and c.row = h.header_row),
firstc as (
  select path, row, coalesce(kind = 'd' and strftime(date, '%Y-%m') = period, false) as in_period,
         coalesce(starts_with(lower(trim(text)), 'average'), false) as is_avg
  from r where col = 1
),
vals as (
  select v.path, v.period, v.row, cc.currency, v.number, f.in_period, f.is_avg
  from r v join cc on cc.path = v.path and cc.col = v.col
  join firstc f on f.path = v.path and f.row = v.row
  where v.number is not null and v.kind in ('n', 'f') and v.number <> 0 and v.row > cc.header_row
),
picked as (
  select path, period, currency,
         arg_max(number, row) filter (where in_period) as closing,
         arg_max(number, row) filter (where is_avg) as average
  from vals group by all
),
priced as (
  select period, currency, closing, coalesce(average, closing) as average from picked
  where closing is not null and currency <> 'EUR'
  union all
  select distinct c.period, 'EUR', 1, 1 from hr join workbook_cells c on c.path = hr.path
)
select distinct * from (
  select period, currency, 'CLOSING' as rate_type, cast(closing as decimal(16,10)) as rate_to_group from priced
  union all
  select period, currency, 'AVERAGE', cast(average as decimal(16,10)) from priced
)
"""

REPORTED_STEPS_SQL = """
with sh(sheet, statement) as (values ('SCI detailed', 'SCI'), ('SFP', 'SFP')),
head as (
  select c.path, c.sheet, s.statement, c.row, c.col, trim(c.text) as name
  from workbook_cells c join sh s on s.sheet = c.sheet
  where c.row <= 9 and c.col >= 3 and c.kind = 's'
),
named as (select * from head where name in (select entity_code from entity_register)),
best as (
  select path, sheet, row as header_row from (
    select path, sheet, row, n, row_number() over (partition by path, sheet order by n desc, row) as rk
    from (select path, sheet, row, count(*) as n from named group by path, sheet, row)
  ) where rk = 1 and n >= 3
),
ecols as (
  select n.path, n.sheet, n.statement, b.header_row, n.col, n.name as entity
  from named n join best b on b.path = n.path and b.sheet = n.sheet and n.row = b.header_row
),
labels as (
  select c.path, c.period, c.sheet, c.row,
         max(case when c.col = 1 then lower(trim(c.text)) end) as marker,
         max(case when c.col = 2 then trim(c.text) end) as label
  from workbook_cells c join best b on b.path = c.path and b.sheet = c.sheet
  where c.row > b.header_row and c.col <= 2 group by all
),
vals as (
  select c.path, c.sheet, c.row, e.entity, e.statement, c.number
  from workbook_cells c join ecols e on e.path = c.path and e.sheet = c.sheet and e.col = c.col
  where c.row > e.header_row and c.number is not null and c.kind in ('n', 'f')
),
sl as (select * from line_catalogue where catalogue = 'STATEMENT'),
rs as (
  select l.path, l.period, v.statement, l.row, v.entity, l.label, sl.line_code,
         cast(v.number as decimal(20,4)) as amount_reported,
         cast(cast(v.number as decimal(20,4)) * coalesce(sl.sign_multiplier, 1) as decimal(20,4)) as amount_presentation
  from labels l join vals v on v.path = l.path and v.sheet = l.sheet and v.row = l.row
  left join sl on sl.statement_type = v.statement and lower(trim(sl.line_label)) = lower(l.label)
  where l.marker = 'x'
),
tcols as (
  select h.path, h.sheet, h.statement, b.header_row, min(h.col) as col
  from head h join best b on b.path = h.path and b.sheet = h.sheet and h.row = b.header_row
  where upper(h.name) = 'TOTAL' group by all
),
tvals as (
  select t.path, t.statement, c.row, max(c.number) as stated
  from workbook_cells c join tcols t on t.path = c.path and t.sheet = c.sheet and t.col = c.col
  where c.row > t.header_row and c.number is not null and c.kind in ('n', 'f') group by all
),
mx as (
  select m.*, cast(t.stated as decimal(20,4)) as stated_total,
         cast(m.row_total - cast(t.stated as decimal(20,4)) as decimal(20,4)) as difference
  from (
    select path, statement, row, max(label) as label, max(line_code) as line_code,
           list_sort(list({'entity': entity, 'amount': amount_reported})) as amounts,
           cast(sum(amount_reported) as decimal(20,4)) as row_total
    from rs group by all
  ) m left join tvals t on t.path = m.path and t.statement = m.statement and t.row = m.row
)
"""

REPORTED_STATEMENTS_SQL = REPORTED_STEPS_SQL + "select * from rs"

REPORTED_BY_LINE_SQL = REPORTED_STEPS_SQL + """
select r.period, r.entity, r.statement, r.line_code, sl.line_label, sl.category_l1, sl.line_order,
       cast(sum(r.amount_reported) as decimal(20,4)) as reported_basis,
       cast(sum(r.amount_presentation) as decimal(20,4)) as reported_presentation
from rs r left join sl on sl.line_code = r.line_code
where r.line_code is not null
group by all
"""

STATEMENT_MATRIX_SQL = REPORTED_STEPS_SQL + """
select path, statement, row, label, line_code, amounts, row_total, stated_total, difference from mx
"""

CHECK_CROSS_FOOT_SQL = REPORTED_STEPS_SQL + """
select path, statement, row, label, row_total, stated_total, difference from mx
where stated_total is not null and abs(difference) > 1
"""

CHECK_UNMAPPED_LABELS_SQL = REPORTED_STEPS_SQL + """
select statement, lower(trim(label)) as label, count(distinct (path, row)) as occurrences
from rs where line_code is null group by all
"""

CHECK_EXTRACT_COVERAGE_SQL = REPORTED_STEPS_SQL + """
, grid as (
  select p.period, s.statement from (select distinct period from workbook_cells) p
  cross join (values ('SCI'), ('SFP')) s(statement)
),
present as (
  select distinct c.period, sh.statement, c.sheet as tab from workbook_cells c join sh on sh.sheet = c.sheet
),
got as (
  select period, statement, cast(count(distinct entity) as integer) as entities,
         cast(count(distinct line_code) as integer) as lines
  from rs group by all
)
select g.period, g.statement, p.tab, coalesce(x.entities, 0) as entities, coalesce(x.lines, 0) as lines,
       case when p.tab is null or coalesce(x.entities, 0) = 0 then 'not_found'
            when x.entities >= 3 then 'ok' else 'group_only' end as status
from grid g
left join present p on p.period = g.period and p.statement = g.statement
left join got x on x.period = g.period and x.statement = g.statement
"""
