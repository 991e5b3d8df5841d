"""The workbook decoder on small workbooks built in the test.

The cell contents are invented for the test.
"""

from __future__ import annotations

import datetime as dt
import io
import tracemalloc
import zipfile

from tillroll.sources.workbooks import _sheet_rows, decode_workbook, read_workbooks, unreadable_cells

CT = """<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"></Types>"""
BOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Data" sheetId="1" r:id="rId3"/><sheet name="Other" sheetId="2" r:id="rId4"/></sheets></workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId4" Target="worksheets/other.xml" Type="worksheet"/>
<Relationship Id="rId3" Target="worksheets/data.xml" Type="worksheet"/></Relationships>"""
STYLES = """<?xml version="1.0" encoding="UTF-8"?>
<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>"""
SHARED = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>InvoiceNo</t></si><si><t>StockCode</t></si><si><t>Description</t></si><si><t>Quantity</t></si>
<si><t>InvoiceDate</t></si><si><t>UnitPrice</t></si><si><t>CustomerID</t></si><si><t>Country</t></si>
<si><t xml:space="preserve">WHITE MUG  </t></si><si><r><t>United </t></r><r><t>Kingdom</t></r></si></sst>"""


def _sheet(rows: str) -> str:
    return (
        '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        f"<sheetData>{rows}</sheetData></worksheet>"
    )


HEADER = '<row r="1">' + "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABCDEFGH")) + "</row>"
DATA = (
    '<row r="2"><c r="A2"><v>536365</v></c><c r="B2" t="inlineStr"><is><t>85123A</t></is></c>'
    '<c r="C2" t="s"><v>8</v></c><c r="D2"><v>6</v></c><c r="E2" s="1"><v>40513.34375</v></c>'
    '<c r="F2"><v>2.55</v></c><c r="G2"><v>17850</v></c><c r="H2" t="s"><v>9</v></c></row>'
    '<row r="3"><c r="A3" t="inlineStr"><is><t>C536379</t></is></c><c r="B3"><v>22633</v></c>'
    '<c r="D3"><v>-1</v></c><c r="E3" s="1"><v>40513.375</v></c><c r="F3"><v>0</v></c>'
    '<c r="H3" t="inlineStr"><is><t>France</t></is></c></row>'
)


def workbook(rows: str = DATA) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("[Content_Types].xml", CT)
        zf.writestr("xl/workbook.xml", BOOK)
        zf.writestr("xl/_rels/workbook.xml.rels", RELS)
        zf.writestr("xl/styles.xml", STYLES)
        zf.writestr("xl/sharedStrings.xml", SHARED)
        zf.writestr("xl/worksheets/data.xml", _sheet(HEADER + rows))
        zf.writestr("xl/worksheets/other.xml", _sheet('<row r="1"><c r="A1"><v>1</v></c></row>'))
    return buf.getvalue()


def test_decode_cells():
    [(cols, unreadable)] = decode_workbook("a.xlsx", workbook())
    assert unreadable == []
    assert cols["InvoiceNo"] == ["536365", "C536379"]
    assert cols["StockCode"] == ["85123A", "22633"]
    assert cols["Description"] == ["WHITE MUG  ", None]
    assert cols["Quantity"] == [6, -1]
    assert cols["InvoiceDate"] == [dt.datetime(2010, 12, 1, 8, 15), dt.datetime(2010, 12, 1, 9, 0)]
    assert cols["UnitPrice"] == [2.55, 0.0]
    assert cols["CustomerID"] == [17850.0, None]
    assert cols["Country"] == ["United Kingdom", "France"]
    assert cols["sheet_row"] == [2, 3]


def test_read_folder_numbers_rows_in_file_order(spark, tmp_path):
    (tmp_path / "b.xlsx").write_bytes(workbook())
    (tmp_path / "a.xlsx").write_bytes(workbook(DATA.replace("536365", "100").replace('r="2"', 'r="2"')))
    (tmp_path / "notes.txt").write_text("not a workbook")
    rows = read_workbooks(spark, str(tmp_path)).orderBy("row_id").collect()
    assert [r.row_id for r in rows] == [1, 2, 3, 4]
    assert [r.InvoiceNo for r in rows] == ["100", "C536379", "536365", "C536379"]


def _many_rows(count: int) -> bytes:
    row = DATA[: DATA.index("</row>") + 6].replace('<row r="2">', "<row>")
    for column in "ABCDEFGH":
        row = row.replace(f' r="{column}2"', "")
    return workbook(row * count)


def test_slices_hold_every_row_in_order():
    slices = [cols["sheet_row"] for cols, _ in decode_workbook("a.xlsx", _many_rows(25), rows=10)]
    assert [len(s) for s in slices] == [10, 10, 5]
    assert [r for s in slices for r in s] == list(range(2, 27))
    assert list(decode_workbook("a.xlsx", _many_rows(0))) == []


def test_rows_are_found_wherever_a_sheet_is_cut(monkeypatch):
    # A made-up sheet with a prefix for its names and a row's end in a comment.
    sheet = _sheet("<row><c><v>1</v></c><!-- </row> --></row>" * 9).replace("xmlns=", "xmlns:x=").replace("</", "</x:")
    for name in ("worksheet", "sheetData", "row", "c", "v"):
        sheet = sheet.replace(f"<{name}", f"<x:{name}")
    for piece in (1, 40, 1 << 17):
        monkeypatch.setattr("tillroll.sources.workbooks.SHEET_PIECE", piece)
        assert [row[0][0].text for row in _sheet_rows(io.BytesIO(sheet.encode()))] == ["1"] * 9
        assert list(_sheet_rows(io.BytesIO(_sheet("").replace("<sheetData></sheetData>", "<sheetData/>").encode()))) == []


def test_long_sheets_need_no_more_memory():
    def peak(count):
        content = _many_rows(count)
        tracemalloc.start()
        assert sum(len(cols["path"]) for cols, _ in decode_workbook("a.xlsx", content, rows=500)) == count
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(20_000) < 1.2 * peak(2_000)


def test_cells_not_taken_as_written_are_listed(spark, tmp_path):
    # Made-up faulty cells: a fractional quantity, a date in words, a date beyond the calendar, a price in words.
    rows = (
        '<row r="2"><c r="A2"><v>1</v></c><c r="D2"><v>2.6</v></c><c r="E2" t="inlineStr"><is><t>soon</t></is></c></row>'
        '<row r="3"><c r="A3"><v>2</v></c><c r="E3"><v>1e12</v></c><c r="F3" t="inlineStr"><is><t>free</t></is></c></row>'
    )
    (tmp_path / "a.xlsx").write_bytes(workbook(rows))
    (tmp_path / "b.xlsx").write_bytes(workbook())
    found = sorted((r.path[-6:], r.sheet_row, r.column, r.value) for r in unreadable_cells(spark, str(tmp_path)).collect())
    assert found == [
        ("a.xlsx", 2, "InvoiceDate", "soon"),
        ("a.xlsx", 2, "Quantity", "2.6"),
        ("a.xlsx", 3, "InvoiceDate", "1e12"),
        ("a.xlsx", 3, "UnitPrice", "free"),
    ]
    first, second = read_workbooks(spark, str(tmp_path)).where("row_id <= 2").orderBy("row_id").collect()
    assert (first.Quantity, first.InvoiceDate, second.InvoiceDate, second.UnitPrice) == (3, None, None, None)
