"""Reading a folder of spreadsheet workbooks (.xlsx) as raw invoice lines.

Workbooks are loaded with Spark's ``binaryFile`` source and decoded on the
executors with ``mapInArrow``; a workbook is a zip archive and is never
split, and the scan packs files into tasks by
``spark.sql.files.maxPartitionBytes``, so files decode in parallel without
their bytes being shuffled. Only the first sheet is read; its first row
holds the headers. Rows are passed on in slices and freed, so besides the
compressed file and its shared strings a task needs the same memory for a
sheet of any length. The decoder handles shared and inline strings, empty
cells, booleans, numeric cells in text columns (written back as plain
digits) and date serials (1900 or 1904 date system).

Cells that cannot be taken as written become NULL or, for fractional
quantities, the nearest whole number; ``unreadable_cells`` lists them.

``row_id`` follows (file name, sheet row). Each workbook is decoded once, and its
rows are numbered on from those of the workbooks before it; no row is sorted or shuffled.
"""

from __future__ import annotations

import datetime as dt
import functools
import io
import math
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from typing import IO, Any
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.ordering import materialize
from tillroll.schemas import RAW_SCHEMA, SHEET_HEADERS

# The decoder runs inside executor tasks; ship its code with the task so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % _NS["m"]
_CELL, _VALUE = _M + "c", _M + "v"

TEXT_COLUMNS = {"InvoiceNo", "StockCode", "Description", "Country"}
INTEGER_COLUMNS = {"Quantity"}
FLOAT_COLUMNS = {"UnitPrice", "CustomerID"}
DATE_COLUMNS = {"InvoiceDate"}

DECODED_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("sheet_row", T.LongType())]
    + [f for f in RAW_SCHEMA.fields if f.name != "row_id"]
)

UNREADABLE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sheet_row", T.LongType()),
        T.StructField("column", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

#: Sheet rows decoded before they are passed on.
SLICE_ROWS = 5_000
#: Bytes of a sheet that are parsed at once.
SHEET_PIECE = 1 << 17


@functools.cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    rid = sheet.get("{%s}id" % _NS["r"])
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _sheet_rows(file: IO[bytes]) -> Iterator[ET.Element]:
    """The rows of a sheet. Some at a time are parsed as a sheet of their own, which takes less time than an event for each cell."""
    text, begin = b"", None
    while piece := file.read(SHEET_PIECE):
        text += piece
        if begin is None:
            begin = re.search(rb"<((?:[\w.-]+:)?)worksheet\b.*?<\1sheetData\b[^>]*(?<!/)>", text, re.DOTALL)
            if begin is None:
                continue
            start, text, prefix = text[: begin.end()], text[begin.end() :], begin[1]
        whole, row_end, rest = text.rpartition(b"</" + prefix + b"row>")
        if not row_end:
            continue
        try:
            rows = ET.XML(start + whole + row_end + b"</" + prefix + b"sheetData></" + prefix + b"worksheet>")
        except ET.ParseError:
            continue  # This end lies within a comment, or beyond the last row.
        text = rest
        yield from rows.iterfind("m:sheetData/m:row", _NS)
    yield from ET.XML((start if begin else b"") + text).iterfind("m:sheetData/m:row", _NS)


def _uses_1904(zf: zipfile.ZipFile) -> bool:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = book.find("m:workbookPr", _NS)
    return pr is not None and pr.get("date1904") in ("1", "true")


def _elements(file: IO[bytes], parent: str, child: str) -> Iterator[ET.Element]:
    """The children of one element, each freed when the next one is asked for."""
    holder = None
    for event, node in ET.iterparse(file, events=("start", "end")):
        if event == "start":
            if node.tag == _M + parent:
                holder = node
        elif node.tag == _M + child:
            yield node
            holder.clear()


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    with zf.open("xl/sharedStrings.xml") as file:
        return ["".join(t.text or "" for t in si.iter(_M + "t")) for si in _elements(file, "sst", "si")]


def _serial_to_datetime(serial: float, base_1904: bool) -> dt.datetime:
    base = dt.datetime(1904, 1, 1) if base_1904 else dt.datetime(1899, 12, 30)
    millis = round(serial * 86400000)
    return base + dt.timedelta(milliseconds=millis)


def _number_text(v: float) -> str:
    if math.isfinite(v) and v == int(v):
        return str(int(v))
    return repr(v)


def _convert(column: str, kind: str, value: str | None, base_1904: bool) -> tuple[Any, bool]:
    """A cell's value for its column, and whether that is what the cell holds."""
    if value is None or value == "":
        return None, True
    if column in TEXT_COLUMNS:
        if kind == "n":
            return _number_text(float(value)), True
        if kind == "b":
            return "TRUE" if value == "1" else "FALSE", True
        return value, True
    try:
        if column in DATE_COLUMNS:
            if kind == "n":
                return _serial_to_datetime(float(value), base_1904), True
            return dt.datetime.fromisoformat(value.strip()).replace(tzinfo=None), True
        number = float(value)
        if column in INTEGER_COLUMNS:
            return round(number), number == round(number)
    except (ValueError, OverflowError):
        return None, False
    return (number, True) if math.isfinite(number) else (None, False)


def _cells(row: ET.Element, strings: list[str]) -> dict[int, tuple[str, str | None]]:
    """Kind and text of a row's cells by column number."""
    cells = {}
    for pos, c in enumerate(c for c in row if c.tag == _CELL):
        kind, ref, value = c.get("t", "n"), c.get("r"), None
        if kind == "inlineStr":
            node = c.find(_M + "is")
            value = "".join(t.text or "" for t in node.iter(_M + "t")) if node is not None else None
            kind = "str"
        else:
            for v in c:
                if v.tag == _VALUE:
                    value = v.text
                    break
            if kind == "s" and value is not None:
                value, kind = strings[int(value)], "str"
        cells[_column_index(ref.rstrip("0123456789")) if ref else pos] = (kind, value)
    return cells


def decode_workbook(path: str, content: bytes, rows: int = SLICE_ROWS) -> Iterator[tuple[dict[str, list], list[tuple]]]:
    """The first sheet of one workbook in slices of at most ``rows`` rows.

    Each slice has the columns of its rows, and the cells that were not taken
    as written: path, sheet row, column, text. A sheet without rows below its
    headers has no slice.
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(zf)
    base_1904 = _uses_1904(zf)
    canonical = {h.lower(): h for h in SHEET_HEADERS}
    header: dict[int, str] = {}
    number = 0
    out, unreadable = {f.name: [] for f in DECODED_SCHEMA.fields}, []
    with zf.open(_first_sheet_path(zf)) as sheet:
        for row in _sheet_rows(sheet):
            # A row without a number follows the one before it.
            number = int(row.get("r") or number + 1)
            cells = _cells(row, strings)
            if not header:
                header = {i: canonical.get(str(v).strip().lower(), str(v)) for i, (_, v) in cells.items()}
                continue
            if not cells:
                continue
            out["path"].append(path)
            out["sheet_row"].append(number)
            by_name = {header.get(i): cell for i, cell in cells.items()}
            for column in SHEET_HEADERS:
                kind, text = by_name.get(column, ("n", None))
                value, as_written = _convert(column, kind, text, base_1904)
                out[column].append(value)
                if not as_written:
                    unreadable.append((path, number, column, text))
            if len(out["path"]) == rows:
                yield out, unreadable
                out, unreadable = {name: [] for name in out}, []
    if out["path"]:
        yield out, unreadable


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, list], list[tuple]]]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            yield from decode_workbook(path.as_py(), content.as_py())


def _decode_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    arrow_schema = pa.schema(
        [
            ("path", pa.string()),
            ("sheet_row", pa.int64()),
            ("InvoiceNo", pa.string()),
            ("StockCode", pa.string()),
            ("Description", pa.string()),
            ("Quantity", pa.int64()),
            ("InvoiceDate", pa.timestamp("us")),
            ("UnitPrice", pa.float64()),
            ("CustomerID", pa.float64()),
            ("Country", pa.string()),
        ]
    )
    for columns, _ in _slices(batches):
        yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)


def _decode_unreadable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.int64(), pa.string(), pa.string()]
    for _, cells in _slices(batches):
        if cells:
            columns = [pa.array(values, kind) for values, kind in zip(zip(*cells), types)]
            yield pa.RecordBatch.from_arrays(columns, names=UNREADABLE_SCHEMA.names)


def _workbook_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select("path", "content")


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """All workbooks in ``folder`` as raw invoice lines with a file-order row_id."""
    decoded = _workbook_files(spark, folder, pattern).mapInArrow(_decode_lines, DECODED_SCHEMA)
    # One task decodes all rows of a workbook, in their order, so only the workbooks need to be put in order.
    placed = materialize(decoded.drop("sheet_row").withColumn("_place", F.monotonically_increasing_id()))
    books = placed.groupBy("path").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    before = books.select("path", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    row_id = F.col("_before") + F.col("_place") - F.col("_first") + 1
    return placed.join(F.broadcast(before), "path").select(row_id.alias("row_id"), *SHEET_HEADERS)


def unreadable_cells(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Cells of the workbooks in ``folder`` that ``read_workbooks`` cannot take as written.

    These are dates and numbers that it reads as NULL, and fractional
    quantities, which it rounds: path, sheet_row, column and the cell's text.
    """
    return _workbook_files(spark, folder, pattern).mapInArrow(_decode_unreadable, UNREADABLE_SCHEMA)


# Lines read back from workbooks written from invoice_lines in row_id order:
# the same rows, row_id renumbered 1..N in file order, NaN read back as NULL.
READ_WORKBOOKS_SQL = """SELECT row_number() OVER (ORDER BY row_id) AS row_id, InvoiceNo, StockCode, Description,
       Quantity, InvoiceDate, CASE WHEN isnan(UnitPrice) THEN NULL ELSE UnitPrice END AS UnitPrice,
       CASE WHEN isnan(CustomerID) THEN NULL ELSE CustomerID END AS CustomerID, Country
FROM invoice_lines"""
