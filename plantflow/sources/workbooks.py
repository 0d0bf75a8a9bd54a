"""Uploaded XLSX workbooks to cell rows.

Spark has no spreadsheet source, so files are read with the ``binaryFile``
source (one row per file, spread over tasks) and decoded inside the tasks
with ``mapInPandas``: an XLSX file is a zip of XML parts, read with
``zipfile`` and ``xml.etree``.  Each task decodes whole files, so the work
is parallel by file and a file never crosses tasks.  Output: one row per
non-empty cell ``(file_path, sheet, row_ord, col_ord, value, is_number)`` with
0-based positions and the cell's text.  A spreadsheet stores dates as day
numbers that only their number format tells from measures; they come out as
``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

import datetime
import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from plantflow.runtime import ship_package

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}

CELL_SCHEMA = "file_path string, sheet string, row_ord int, col_ord int, value string, is_number boolean"

# Built-in number formats that show dates or times, those of other locales included.
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Day number after 31 December 9999.
LAST_SERIAL = 2_958_466

_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """Concatenated text runs of a string item (plain or rich text)."""
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _is_date_format(number: int, code: str | None) -> bool:
    """Whether a number format shows dates or times: a built-in one by its
    number, another by date letters outside quotes, brackets and escapes."""
    if code is None:
        return number in DATE_FORMATS
    return bool(re.search(r"[ymdhs]", re.sub(r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", code), re.IGNORECASE))


def _date_styles(styles: bytes) -> list[bool]:
    """For every cell style, whether it shows dates."""
    root = ET.fromstring(styles)
    codes = {int(f.get("numFmtId")): f.get("formatCode") for f in root.iterfind("m:numFmts/m:numFmt", NS)}
    numbers = [int(x.get("numFmtId", 0)) for x in root.iterfind("m:cellXfs/m:xf", NS)]
    return [_is_date_format(n, codes.get(n)) for n in numbers]


def date_text(serial: str, from_1904: bool) -> str:
    """Date and time of a day number in the workbook's date system; a number
    outside the calendar stays as it is."""
    days = float(serial)
    if not 0 <= days < LAST_SERIAL:
        return serial
    # The 1900 system counts a 29 February 1900 that never was.
    start = datetime.datetime(1904, 1, 1) if from_1904 else datetime.datetime(1899, 12, 31 if days < 60 else 30)
    return f"{start + datetime.timedelta(seconds=round(days * 86400)):%Y-%m-%d %H:%M:%S}"


def decode_workbook(data: bytes, wanted: set[str] | None = None):
    """Yield (sheet, row_ord, col_ord, value, is_number) of every cell with content."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", NS)]
        book = ET.fromstring(z.read("xl/workbook.xml"))
        system = book.find("m:workbookPr", NS)
        from_1904 = system is not None and system.get("date1904") in ("1", "true")
        dates = _date_styles(z.read("xl/styles.xml")) if "xl/styles.xml" in names else []
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", NS)}
        for sh in book.find("m:sheets", NS).findall("m:sheet", NS):
            name = sh.get("name")
            if wanted is not None and name not in wanted:
                continue
            target = targets[sh.get(f"{{{NS['r']}}}id")].lstrip("/")
            part = target if target.startswith("xl/") else f"xl/{target}"
            for _, c in ET.iterparse(io.BytesIO(z.read(part))):
                if c.tag != f"{{{NS['m']}}}c":
                    continue
                m = _REF.match(c.get("r", ""))
                if not m:
                    continue
                kind, style = c.get("t", "n"), int(c.get("s", 0))
                is_date = kind == "n" and style < len(dates) and dates[style]
                v = c.find("m:v", NS)
                if kind == "inlineStr":
                    node = c.find("m:is", NS)
                    value = _text(node) if node is not None else None
                elif v is None:
                    value = None
                elif kind == "s":
                    value = shared[int(v.text)]
                elif kind == "b":
                    value = "TRUE" if v.text == "1" else "FALSE"
                elif kind == "d":
                    value = v.text.replace("T", " ")[:19]
                elif is_date and v.text:
                    value = date_text(v.text, from_1904)
                else:
                    value = v.text
                if value is not None:
                    yield name, int(m.group(2)) - 1, _col_index(m.group(1)), value, kind == "n" and not is_date
                c.clear()


def workbook_cells(files: DataFrame, sheets=None) -> DataFrame:
    """Cells of the named sheets (all when ``sheets`` is None) of a table of
    workbooks ``(path, content)``."""
    ship_package(files.sparkSession)
    wanted = set(sheets) if sheets else None

    def decode(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                cells = pd.DataFrame(decode_workbook(bytes(content), wanted),
                                     columns=["sheet", "row_ord", "col_ord", "value", "is_number"])
                cells.insert(0, "file_path", path)
                yield cells

    return files.select("path", "content").mapInPandas(decode, CELL_SCHEMA)


def read_workbooks(spark: SparkSession, path_glob: str, sheets=None) -> DataFrame:
    """Cells of every workbook file matching ``path_glob``, as :func:`workbook_cells`."""
    return workbook_cells(spark.read.format("binaryFile").load(path_glob), sheets)
