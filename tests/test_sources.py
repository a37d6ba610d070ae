"""File sources: a hand-built workbook with the awkward parts of the format, statement
exports in several encodings with bad rows, and pack names."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile
from decimal import Decimal

import pytest

from ledgerloom.sources import exports, packs, workbooks

MAIN = workbooks.MAIN_NS


def _xlsx(sheets: dict[str, str], shared: str, styles: str) -> bytes:
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{workbooks.REL_NS}"><sheets>'
        + "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
        + "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{workbooks.PKG_REL_NS}">'
        + "".join(f'<Relationship Id="rId{i}" Target="/xl/worksheets/s{i}.xml"/>' for i in range(1, len(sheets) + 1))
        + "</Relationships>",
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}">{shared}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}">{styles}</styleSheet>',
    }
    for i, body in enumerate(sheets.values(), 1):
        parts[f"xl/worksheets/s{i}.xml"] = f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, body in parts.items():
            zf.writestr(name, body)
    return buf.getvalue()


def _sample_workbook() -> bytes:
    shared = ("<si><t>Code</t></si><si><r><t>Trade </t></r><r><t>receivables</t></r><rPh><t>x</t></rPh></si>"
              "<si><t>tab_x0009_here</t></si>")
    styles = ('<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy;@"/><numFmt numFmtId="165" '
              'formatCode="#,##0.00"/></numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="164"/>'
              '<xf numFmtId="165"/><xf numFmtId="14"/></cellXfs>')
    tb = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
        '<row r="2"><c r="A2" t="inlineStr"><is><t> 1000 </t></is></c><c r="C2" s="2"><v>1234.5</v></c>'
        '<c r="D2" s="1"><v>45688</v></c><c r="E2" s="3"><v>45689</v></c></row>'
        '<row r="3"><c r="C3"><v>-0.25</v></c><c r="D3" t="s"><v>2</v></c></row>'
        # Cells without references continue from the last position.
        '<row><c><v>7</v></c><c t="b"><v>1</v></c></row>'
    )
    group = (
        "<row r=\"4\"><c r=\"C4\"><f t=\"shared\" ref=\"C4:D5\" si=\"0\">'TB E1'!C2+$B$1+C3</f><v>1</v></c>"
        '<c r="D4"><f t="shared" si="0"/><v>2</v></c></row>'
        '<row r="5"><c r="C5"><f t="shared" si="0"/><v>3</v></c>'
        '<c r="E5" t="str"><f>"A"&amp;B1</f><v>Ax</v></c><c r="F5"><f>SUM(Rates!B2:B9)</f></c></row>'
    )
    return _xlsx({"TB E1": tb, "Group TB": group}, shared, styles)


def test_workbook_cells_parse_every_cell_form(spark):
    folder = tempfile.mkdtemp(prefix="packs-")
    os.makedirs(os.path.join(folder, "group"))
    with open(os.path.join(folder, "group", "Pack March 2025.xlsx"), "wb") as f:
        f.write(_sample_workbook())
    with open(os.path.join(folder, "group", "~$Pack March 2025.xlsx"), "wb") as f:
        f.write(b"lock file")
    cells = workbooks.read_workbook_cells(spark, folder)
    got = {(r.sheet, r.row, r.col): (r.kind, r.text, r.number, r.date, r.formula) for r in cells.collect()}
    assert {r.path for r in cells.select("path").collect()} == {"group/Pack March 2025.xlsx"}
    assert {r.period for r in cells.select("period").collect()} == {"2025-03"}
    assert got[("TB E1", 1, 2)] == ("s", "Trade receivables", None, None, None)
    assert got[("TB E1", 2, 1)] == ("s", " 1000 ", None, None, None)
    assert got[("TB E1", 2, 3)] == ("n", None, Decimal("1234.5"), None, None)
    assert got[("TB E1", 2, 4)] == ("d", None, None, dt.date(2025, 1, 31), None)
    assert got[("TB E1", 2, 5)] == ("d", None, None, dt.date(2025, 2, 1), None)
    assert got[("TB E1", 3, 4)] == ("s", "tab\there", None, None, None)
    assert got[("TB E1", 4, 1)][:3] == ("n", None, Decimal("7"))
    assert got[("Group TB", 4, 4)] == ("f", None, Decimal("2"), None, "='TB E1'!D2+$B$1+D3")
    assert got[("Group TB", 5, 3)] == ("f", None, Decimal("3"), None, "='TB E1'!C3+$B$1+C4")
    assert got[("Group TB", 5, 5)] == ("f", "Ax", None, None, '="A"&B1')
    assert got[("Group TB", 5, 6)] == ("f", None, None, None, "=SUM(Rates!B2:B9)")


def test_shift_formula_keeps_anchors_and_quoted_names():
    assert workbooks.shift_formula("'TB E0001'!C5+$D$2+D$2+$D2+LOG10(A1)", 2, 1) == (
        "'TB E0001'!D7+$D$2+E$2+$D4+LOG10(B3)"
    )


def test_pack_names(spark):
    names = [
        "Management Pack Apr 2025.xlsx", "March 2026 Consolidated Accounts.XLSM", "pack 2025-11 final.xlsx",
        "Pack_2024_7.xlsx", "Sept'25 2025 pack.xlsx", "~$Management Pack Apr 2025.xlsx", "notes 2025-01.csv",
        "no date.xlsx", "Report 2025-13.xlsx",
    ]
    paths = spark.createDataFrame([(f"/x/{n}",) for n in names], "path string")
    got = {r.path.split("/")[-1]: (r.period, str(r.period_end)) for r in packs.pack_periods(paths).collect()}
    assert got == {
        "Management Pack Apr 2025.xlsx": ("2025-04", "2025-04-30"),
        "March 2026 Consolidated Accounts.XLSM": ("2026-03", "2026-03-31"),
        "pack 2025-11 final.xlsx": ("2025-11", "2025-11-30"),
        "Pack_2024_7.xlsx": ("2024-07", "2024-07-31"),
        "Sept'25 2025 pack.xlsx": ("2025-09", "2025-09-30"),
    }


def test_exports_in_mixed_encodings(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    header = "Entity,PERIOD,line_code,amount_group\n"
    # Made-up export rows; the last rows of each file are bad on purpose.
    files = {
        "entity_income_statement_a.csv": (header + 'E1,2025-01,revenue,"1,000.50"\nE1,2025-01,revenue,2\n'
                                          ",2025-01,revenue,5\nE1,2025-01,,5\nE1,2025-01,revenue,abc\n").encode("utf-8-sig"),
        "entity_income_statement_b.csv": (header + "E2,2025-01,revenue,\nE2,2025-01,café,3\n").encode("utf-16"),
        "entity_balance_sheet_c.csv": ("amount_group,entity,period,line_code\r\n7,E1,2025-01,cash\r\n").encode("utf-16-le"),
        "entity_balance_sheet_d.csv": (header + "E3,2025-01,réserve,4\n").encode("latin-1"),
        "other.csv": (header + "E9,2025-01,x,1\n").encode("utf-8"),
    }
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    got = {(r.entity, r.period, r.statement, r.line_code): r.amount for r in exports.read_exports(
        spark, folder, {"SCI": "entity_income_statement", "SFP": "entity_balance_sheet"}).collect()}
    assert got == {
        ("E1", "2025-01", "SCI", "revenue"): Decimal("1002.5000"),
        ("E2", "2025-01", "SCI", "revenue"): Decimal("0.0000"),
        ("E2", "2025-01", "SCI", "café"): Decimal("3.0000"),
        ("E1", "2025-01", "SFP", "cash"): Decimal("7.0000"),
        ("E3", "2025-01", "SFP", "réserve"): Decimal("4.0000"),
    }


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "utf-16", "utf-16-le", "utf-16-be", "latin-1"])
def test_quoted_line_breaks_keep_their_amounts(spark, tmp_path, encoding):
    # Made-up rows: the note before the amount runs over two lines and holds quotes.
    note = '"first line\nsecond ""line"", é"'
    text = "entity,note,period,line_code,amount_group\n" + "".join(f"E{i},{note},2025-01,cash,5\n" for i in range(50))
    (tmp_path / "income [1] a+b.csv").write_bytes(text.encode(encoding))
    rows = exports.read_exports(spark, str(tmp_path), {"SCI": "income [1] a+b"}).collect()
    assert {(r.entity, r.line_code, r.amount) for r in rows} == {(f"E{i}", "cash", Decimal(5)) for i in range(50)}


def test_large_exports_are_read_in_pieces(spark, tmp_path):
    text = "entity,period,line_code,amount_group\n" + "".join(f"é{i % 7},2025-01,cash,1\n" for i in range(20000))
    (tmp_path / "income.csv").write_bytes(text.encode("latin-1"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        rows = exports.read_exports(spark, str(tmp_path), {"SCI": "income"}).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sum(r.amount for r in rows) == 20000 and {r.entity for r in rows} == {f"é{i}" for i in range(7)}
