"""Statement workbooks (``.xlsx``) decoded into raw statement lines on the executors.

A workbook holds one account's statement: a header row, then five positional
columns -- booking date, value date, movement type, signed amount, currency --
newest movement first. The account is taken from the file name
(``EC_<account>_...``, else its first run of digits). As rows are newest
first, ``seq`` is minus the row number, so it increases with booking order
within the workbook; ``loaded_at`` is the file's modification time.

Spark has no Excel source: ``binaryFile`` lists and reads the files (one row
per file, split across tasks by size) and ``mapInArrow`` decodes each one with
the standard ``zipfile`` and ``xml.etree`` modules, yielding Arrow batches of
bounded size, so no file is ever gathered on the driver.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from revline.schema import STATEMENT_LINES

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_FIELDS = ["data_operazione", "data_valuta", "descrizione", "importo", "divisa"]
_EXCEL_EPOCH = dt.date(1899, 12, 30)  # day 0 of Excel's 1900 date system
_BATCH_ROWS = 10_000
_ARROW_SCHEMA = pa.schema(
    [
        ("account_id", pa.int64()),
        ("file_name", pa.string()),
        ("seq", pa.int64()),
        ("data_operazione", pa.string()),
        ("data_valuta", pa.string()),
        ("descrizione", pa.string()),
        ("importo", pa.float64()),
        ("divisa", pa.string()),
        ("loaded_at", pa.timestamp("us", tz="UTC")),
    ]
)


def account_from_name(file_name: str) -> int | None:
    """``EC_<account>_<yyyymm>...`` gives ``<account>``; otherwise the first run of digits."""
    m = re.match(r"EC_(\d+)", file_name) or re.search(r"(\d+)", file_name)
    return int(m.group(1)) if m else None


def _column_index(ref: str) -> int:
    """``"C12"`` -> 2 (zero-based column of a cell reference)."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ET.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_NS}t")) for si in root.iter(f"{_NS}si")]


def _first_sheet(book: zipfile.ZipFile) -> str:
    """Path of the workbook's first sheet, following the workbook relationships."""
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    sheet = next(workbook.iter(f"{_NS}sheet"))
    rel_id = sheet.get(f"{_REL_NS}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    return "xl/worksheets/sheet1.xml"


def _cell_value(cell: ET.Element, shared: list[str]):
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{_NS}t"))
    v = cell.find(f"{_NS}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind in ("str", "e"):
        return v.text
    if kind == "b":
        return v.text == "1"
    try:
        return float(v.text)
    except ValueError:
        return v.text


def _sheet_rows(book: zipfile.ZipFile, shared: list[str]) -> Iterator[list]:
    """Rows of the first sheet as lists of cell values, skipped cells as None."""
    with book.open(_first_sheet(book)) as sheet:
        for _, elem in ET.iterparse(sheet):
            if elem.tag != f"{_NS}row":
                continue
            values: list = []
            for i, cell in enumerate(elem.iter(f"{_NS}c")):
                ref = cell.get("r")
                at = _column_index(ref) if ref else i
                values.extend([None] * (at - len(values) + 1))
                values[at] = _cell_value(cell, shared)
            yield values
            elem.clear()


def _date_text(value) -> str | None:
    """A date cell as day-month-year text; Excel date serials become ``dd/mm/yyyy``."""
    if value is None:
        return None
    if isinstance(value, float):
        return (_EXCEL_EPOCH + dt.timedelta(days=int(value))).strftime("%d/%m/%Y")
    return str(value)


#: An amount typed as text with a decimal comma, such as -1.234,56.
_ITALIAN_AMOUNT = re.compile(r"[+-]?(\d+|\d{1,3}(\.\d{3})+),\d+")


def _amount(value) -> float | None:
    if value is None or isinstance(value, bool):
        return None
    if isinstance(value, float):
        return value
    text = str(value).strip()
    if _ITALIAN_AMOUNT.fullmatch(text):
        text = text.replace(".", "").replace(",", ".")
    try:
        return float(text)
    except ValueError:
        return None


def _text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)


def decode_workbook(content: bytes, file_name: str, loaded_at: dt.datetime | None) -> Iterator[pa.RecordBatch]:
    """Raw statement lines of one workbook, in Arrow batches of at most ``_BATCH_ROWS`` rows."""
    account = account_from_name(file_name)
    book = zipfile.ZipFile(io.BytesIO(content))
    rows = _sheet_rows(book, _shared_strings(book))
    next(rows, None)  # header row
    columns: dict[str, list] = {name: [] for name in _ARROW_SCHEMA.names}
    number = 0
    for cells in rows:
        cells = (cells + [None] * 5)[:5]
        if all(c is None for c in cells):
            continue
        number += 1
        op, value, desc, amount, currency = cells
        columns["account_id"].append(account)
        columns["file_name"].append(file_name)
        columns["seq"].append(-number)
        columns["data_operazione"].append(_date_text(op))
        columns["data_valuta"].append(_date_text(value))
        columns["descrizione"].append(_text(desc))
        columns["importo"].append(_amount(amount))
        columns["divisa"].append(_text(currency))
        columns["loaded_at"].append(loaded_at)
        if number % _BATCH_ROWS == 0:
            yield pa.RecordBatch.from_pydict(columns, schema=_ARROW_SCHEMA)
            columns = {name: [] for name in _ARROW_SCHEMA.names}
    if columns["seq"]:
        yield pa.RecordBatch.from_pydict(columns, schema=_ARROW_SCHEMA)


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for f in batch.to_pylist():
            yield from decode_workbook(f["content"], os.path.basename(f["path"]), f["modificationTime"])


def read_statement_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Raw statement lines (the ``statement_lines`` schema) of every workbook below ``folder``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "modificationTime", "content")
    )
    return files.mapInArrow(_decode_files, STATEMENT_LINES)
