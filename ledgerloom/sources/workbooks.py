"""Ingesting a folder of workbooks into the cell table, in parallel over files.

Spark lists the packs and reads each file's bytes (``binaryFile``); a pandas function
on the executors opens each workbook as the zip of XML parts it is and emits one row
per non-empty cell: (path, period, sheet, row, col, kind, text, number, date,
formula). Kinds: ``s`` text, ``n`` number, ``d`` date (a number in a date style),
``f`` formula (its cached value in ``number``, or in ``text`` for a text result).
Shared strings, inline and rich text, date styles and shared formulas are handled.
Only this step runs Python per file; everything downstream is Spark SQL.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.packs import pack_periods

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
NS = {"m": MAIN_NS}

CELL_SCHEMA = (
    "path string, period string, sheet string, row int, col int, kind string, text string, "
    "number decimal(30,10), date date, formula string"
)
# Built-in number formats that display dates.
DATE_FORMAT_IDS = frozenset(range(14, 23)) | {45, 46, 47}
# Day zero of the 1900 date system.
EXCEL_EPOCH = dt.date(1899, 12, 30)

_REF = re.compile(r"^([A-Z]{1,3})(\d+)$")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_QUOTED = re.compile(r"('[^']*'|\"[^\"]*\")")
_CELL_IN_FORMULA = re.compile(r"(?<![A-Za-z0-9_.])(\$?)([A-Z]{1,3})(\$?)(\d+)(?![\d(])")


def col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def col_letters(n: int) -> str:
    out = ""
    while n:
        n, r = divmod(n - 1, 26)
        out = chr(65 + r) + out
    return out


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _text_of(node: ET.Element) -> str:
    """Text of a string item: plain or rich runs, phonetic runs left out."""
    plain = node.find("m:t", NS)
    if plain is not None:
        return _unescape(plain.text or "")
    return "".join(_unescape(t.text or "") for t in node.findall("m:r/m:t", NS))


def _is_date_code(code: str) -> bool:
    bare = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return any(ch in bare for ch in "dy")


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.findall("m:numFmts/m:numFmt", NS)}
    styles = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", NS)):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in DATE_FORMAT_IDS or (fmt in custom and _is_date_code(custom[fmt])):
            styles.add(i)
    return styles


def _sheet_parts(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall(f"{{{PKG_REL_NS}}}Relationship")}
    parts = []
    for sheet in book.findall("m:sheets/m:sheet", NS):
        target = targets.get(sheet.get(f"{{{REL_NS}}}id"), "")
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        parts.append((sheet.get("name"), part))
    return parts


def shift_formula(formula: str, rows: int, cols: int) -> str:
    """A shared formula as seen from a cell ``rows`` down and ``cols`` right of its
    master: relative references move, anchored ($) parts and quoted text do not."""
    def move(m: re.Match) -> str:
        c_abs, letters, r_abs, digits = m.groups()
        c = letters if c_abs else col_letters(col_number(letters) + cols)
        r = digits if r_abs else str(int(digits) + rows)
        return f"{c_abs}{c}{r_abs}{r}"

    pieces = _QUOTED.split(formula)
    return "".join(p if _QUOTED.fullmatch(p) else _CELL_IN_FORMULA.sub(move, p) for p in pieces)


def _number(value: str | None) -> Decimal | None:
    if value is None:
        return None
    try:
        return Decimal(value)
    except InvalidOperation:
        return None


def parse_workbook(data: bytes) -> list[tuple]:
    """Cells of one workbook: (sheet, row, col, kind, text, number, date, formula)."""
    out: list[tuple] = []
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        strings: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            strings = [_text_of(si) for si in sst.findall("m:si", NS)]
        dates = _date_styles(zf)
        for name, part in _sheet_parts(zf):
            if part not in zf.namelist():
                continue
            masters: dict[str, tuple[int, int, str]] = {}
            root = ET.fromstring(zf.read(part))
            next_row = 1
            for row in root.findall("m:sheetData/m:row", NS):
                r = int(row.get("r", next_row))
                next_row = r + 1
                next_col = 1
                for cell in row.findall("m:c", NS):
                    ref = _REF.match(cell.get("r", ""))
                    c = col_number(ref.group(1)) if ref else next_col
                    next_col = c + 1
                    t = cell.get("t", "n")
                    v = cell.find("m:v", NS)
                    value = v.text if v is not None else None
                    f = cell.find("m:f", NS)
                    formula = None
                    if f is not None:
                        if f.get("t") == "shared" and f.get("si") is not None:
                            if f.text:
                                masters[f.get("si")] = (r, c, f.text)
                                formula = f.text
                            elif f.get("si") in masters:
                                mr, mc, text = masters[f.get("si")]
                                formula = shift_formula(text, r - mr, c - mc)
                        else:
                            formula = f.text
                    if formula is not None:
                        formula = _unescape(formula)
                        text = _unescape(value) if t in ("str", "e") and value is not None else None
                        number = _number(value) if t not in ("str", "e", "s") else None
                        if t == "s" and value is not None:
                            text = strings[int(value)]
                        out.append((name, r, c, "f", text, number, None, "=" + formula))
                    elif t == "s" and value is not None:
                        out.append((name, r, c, "s", strings[int(value)], None, None, None))
                    elif t == "inlineStr":
                        node = cell.find("m:is", NS)
                        if node is not None:
                            out.append((name, r, c, "s", _text_of(node), None, None, None))
                    elif t in ("str", "e") and value is not None:
                        out.append((name, r, c, "s", _unescape(value), None, None, None))
                    elif value is not None:
                        number = _number(value)
                        if number is None:
                            continue
                        if int(cell.get("s", "0")) in dates:
                            day = EXCEL_EPOCH + dt.timedelta(days=int(number))
                            out.append((name, r, c, "d", None, None, day, None))
                        else:
                            out.append((name, r, c, "n", None, number, None, None))
    return out


def _cells_of_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["path", "period", "sheet", "row", "col", "kind", "text", "number", "date", "formula"]
    for batch in batches:
        rows = []
        for path, period, content in zip(batch["path"], batch["period"], batch["content"]):
            rows.extend((path, period) + cell for cell in parse_workbook(bytes(content)))
        frame = pd.DataFrame(rows, columns=cols)
        frame["row"] = frame["row"].astype("int32")
        frame["col"] = frame["col"].astype("int32")
        yield frame


def read_workbook_cells(spark: SparkSession, folder: str, sheets: list[str] | None = None,
                        relative: bool = True) -> DataFrame:
    """The cell table of every pack under ``folder``.

    Packs are listed and dated by :func:`pack_periods` on the same scan; each file's
    bytes are parsed in the task that read them. ``sheets`` keeps only the named sheets (the parse is
    opaque to Spark, so this filter is applied right after it). With ``relative``,
    paths are given relative to ``folder``.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    packs = pack_periods(files.select("path", "content")).select("path", "period", "content")
    cells = packs.mapInPandas(_cells_of_files, CELL_SCHEMA)
    if sheets:
        cells = cells.filter(F.col("sheet").isin(*sheets))
    if relative:
        root = folder.rstrip("/") + "/"
        cells = cells.withColumn("path", F.regexp_replace("path", r"^.*?" + re.escape(root.lstrip("/")), ""))
    return cells
