"""Reference SQL for the formula-lineage jobs, for DuckDB over the same tables."""

# Cross-sheet references: ranges first (single column, at most 130 rows), then single
# cells in the formula with every range blanked out.
FORMULA_REFERENCES_SQL = r"""
with f as (
  select path, sheet, row, col, formula from workbook_cells where formula is not null
),
ranges as (
  select path, sheet, row, col,
         unnest(regexp_extract_all(formula, '(?:''([^'']+)''|(\w+))!\$?([A-Za-z]{1,3})\$?(\d+):\$?([A-Za-z]{1,3})\$?(\d+)', 1)) as q,
         unnest(regexp_extract_all(formula, '(?:''([^'']+)''|(\w+))!\$?([A-Za-z]{1,3})\$?(\d+):\$?([A-Za-z]{1,3})\$?(\d+)', 2)) as b,
         unnest(regexp_extract_all(formula, '(?:''([^'']+)''|(\w+))!\$?([A-Za-z]{1,3})\$?(\d+):\$?([A-Za-z]{1,3})\$?(\d+)', 3)) as c1,
         unnest(regexp_extract_all(formula, '(?:''([^'']+)''|(\w+))!\$?([A-Za-z]{1,3})\$?(\d+):\$?([A-Za-z]{1,3})\$?(\d+)', 4)) as r1,
         unnest(regexp_extract_all(formula, '(?:''([^'']+)''|(\w+))!\$?([A-Za-z]{1,3})\$?(\d+):\$?([A-Za-z]{1,3})\$?(\d+)', 5)) as c2,
         unnest(regexp_extract_all(formula, '(?:''([^'']+)''|(\w+))!\$?([A-Za-z]{1,3})\$?(\d+):\$?([A-Za-z]{1,3})\$?(\d+)', 6)) as r2
  from f
),
range_idx as (
  select path, sheet, row, col, case when q <> '' then q else b end as target_sheet,
         list_reduce(list_transform(string_split(upper(c1), ''), lambda x: ascii(x) - 64), lambda a, z: a * 26 + z) as ci1,
         list_reduce(list_transform(string_split(upper(c2), ''), lambda x: ascii(x) - 64), lambda a, z: a * 26 + z) as ci2,
         cast(r1 as integer) as r1, cast(r2 as integer) as r2
  from ranges
),
expanded as (
  select path, sheet, row, col, target_sheet,
         cast(unnest(generate_series(least(r1, r2), greatest(r1, r2))) as integer) as target_row, ci1 as target_col
  from range_idx where ci1 = ci2 and abs(r2 - r1) + 1 <= 130
),
masked as (
  select path, sheet, row, col,
         regexp_replace(formula, '(?:''([^'']+)''|(\w+))!\$?([A-Za-z]{1,3})\$?(\d+):\$?([A-Za-z]{1,3})\$?(\d+)', ' ', 'g') as m
  from f
),
cells as (
  select path, sheet, row, col,
         unnest(regexp_extract_all(m, '(?:''([^'']+)''|(\w+))!\$?([A-Za-z]{1,3})\$?(\d+)', 1)) as q,
         unnest(regexp_extract_all(m, '(?:''([^'']+)''|(\w+))!\$?([A-Za-z]{1,3})\$?(\d+)', 2)) as b,
         unnest(regexp_extract_all(m, '(?:''([^'']+)''|(\w+))!\$?([A-Za-z]{1,3})\$?(\d+)', 3)) as c,
         unnest(regexp_extract_all(m, '(?:''([^'']+)''|(\w+))!\$?([A-Za-z]{1,3})\$?(\d+)', 4)) as r
  from masked
),
singles as (
  select path, sheet, row, col, case when q <> '' then q else b end as target_sheet,
         cast(r as integer) as target_row,
         list_reduce(list_transform(string_split(upper(c), ''), lambda x: ascii(x) - 64), lambda a, z: a * 26 + z) as target_col
  from cells
)
select distinct path, sheet, row, col, target_sheet, target_row, target_col from expanded
union
select distinct path, sheet, row, col, target_sheet, target_row, target_col from singles
"""

# Walk from labelled group-TB formula cells, at most three hops, to the entity's own
# trial balance; intermediate targets must hold formulas and may not be another
# listed entity's trial balance.
TRACE_LINEAGE_SQL = FORMULA_REFERENCES_SQL.replace(
    "select distinct path, sheet, row, col, target_sheet, target_row, target_col from expanded\nunion\n"
    "select distinct path, sheet, row, col, target_sheet, target_row, target_col from singles\n",
    "",
) + r"""
, edges as (
  select distinct path, sheet, row, col, target_sheet, target_row, target_col from expanded
  union
  select distinct path, sheet, row, col, target_sheet, target_row, target_col from singles
),
heads as (
  select path, col, trim(text) as entity from workbook_cells
  where sheet = 'Group TB' and row = 2 and kind = 's' and trim(text) <> ''
),
labels as (
  select w.path, w.row, l.line_code from workbook_cells w
  join line_catalogue l on l.catalogue = 'STATEMENT' and lower(trim(l.line_label)) = lower(trim(w.text))
  where w.sheet = 'Group TB' and w.col = 2 and w.kind = 's'
),
starts as (
  select w.path, w.period, h.entity, lb.line_code, w.sheet, w.row, w.col
  from workbook_cells w join labels lb on lb.path = w.path and lb.row = w.row
  join heads h on h.path = w.path and h.col = w.col
  where w.sheet = 'Group TB' and w.formula is not null
),
fcells as (select distinct path, sheet, row, col from workbook_cells where formula is not null),
others as (select distinct path, 'TB ' || entity as sheet from heads),
h1 as (
  select s.path, s.period, s.entity, s.line_code, e.target_sheet, e.target_row, e.target_col
  from starts s join edges e on e.path = s.path and e.sheet = s.sheet and e.row = s.row and e.col = s.col
),
f1 as (
  select distinct h.* from h1 h
  where h.target_sheet <> 'TB ' || h.entity
    and not exists (select 1 from others o where o.path = h.path and o.sheet = h.target_sheet)
    and exists (select 1 from fcells c where c.path = h.path and c.sheet = h.target_sheet
                and c.row = h.target_row and c.col = h.target_col)
),
h2 as (
  select f.path, f.period, f.entity, f.line_code, e.target_sheet, e.target_row, e.target_col
  from f1 f join edges e on e.path = f.path and e.sheet = f.target_sheet and e.row = f.target_row and e.col = f.target_col
),
f2 as (
  select distinct h.* from h2 h
  where h.target_sheet <> 'TB ' || h.entity
    and not exists (select 1 from others o where o.path = h.path and o.sheet = h.target_sheet)
    and exists (select 1 from fcells c where c.path = h.path and c.sheet = h.target_sheet
                and c.row = h.target_row and c.col = h.target_col)
),
h3 as (
  select f.path, f.period, f.entity, f.line_code, e.target_sheet, e.target_row, e.target_col
  from f2 f join edges e on e.path = f.path and e.sheet = f.target_sheet and e.row = f.target_row and e.col = f.target_col
),
hits as (
  select path, period, entity, line_code, target_row as tb_row from h1 where target_sheet = 'TB ' || entity
  union
  select path, period, entity, line_code, target_row from h2 where target_sheet = 'TB ' || entity
  union
  select path, period, entity, line_code, target_row from h3 where target_sheet = 'TB ' || entity
),
acc as (
  select path, sheet, row,
         max(case when col = 1 and kind = 's' and trim(text) <> '' then trim(text) end) as account,
         max(case when col = 2 and kind = 's' and trim(text) <> '' then trim(text) end) as description
  from workbook_cells where sheet like 'TB %' group by all
)
select distinct h.path, h.period, h.entity, h.line_code, h.tb_row, a.account, a.description
from hits h left join acc a on a.path = h.path and a.sheet = 'TB ' || h.entity and a.row = h.tb_row
"""
