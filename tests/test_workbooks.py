"""Workbooks decoded on the executors: shared and inline strings, skipped cells, numbers and dates."""

from __future__ import annotations

import datetime as dt
import zipfile

import pytest

from tillroll.sources import workbooks
from tillroll.sources.workbooks import decode_workbook, read_workbooks

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RNS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _xlsx(path, sheet_rows: str, shared: list[str], date1904: bool = False):
    """A minimal workbook written by hand; ``sheet_rows`` is the sheetData XML."""
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    sst = "".join(shared)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("[Content_Types].xml", '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="{RNS}">{pr}<sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId7" Type="{RNS}/worksheet" Target="worksheets/data.xml"/></Relationships>',
        )
        zf.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{NS}"><numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/></numFmts>'
            '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>',
        )
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS}">{sst}</sst>')
        zf.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{NS}"><sheetData>{sheet_rows}</sheetData></worksheet>')


def _book_one(path):
    # Made-up sale lines; header spelling and order differ from the declared schema.
    shared = [
        "<si><t>Product ID</t></si>",
        "<si><t>transaction_date</t></si>",
        '<si><r><t>Lap</t></r><r><t xml:space="preserve">top </t></r></si>',
        '<si><t xml:space="preserve"> cash </t></si>',
    ]
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>Product Name</t></is></c>'
        '<c r="C1" t="inlineStr"><is><t>Payment-Method</t></is></c><c r="D1" t="inlineStr"><is><t>phone</t></is></c>'
        '<c r="E1" t="inlineStr"><is><t>quantity</t></is></c><c r="F1" t="inlineStr"><is><t>price</t></is></c>'
        '<c r="G1" t="s"><v>1</v></c><c r="H1" t="inlineStr"><is><t>loaded_at</t></is></c></row>'
        '<row r="2"><c r="A2"><v>100042</v></c><c r="B2" t="s"><v>2</v></c><c r="C2" t="s"><v>3</v></c>'
        '<c r="D2"><v>9876543210</v></c><c r="E2" t="inlineStr"><is><t>2.0</t></is></c><c r="F2"><v>2102.99</v></c>'
        '<c r="G2" s="1"><v>45366</v></c><c r="H2" s="2"><v>45367.041666666664</v></c></row>'
        # Row 3 skips B and C entirely and holds an empty text cell.
        '<row r="3"><c r="A3"><v>100001</v></c><c r="D3" t="inlineStr"><is><t></t></is></c>'
        '<c r="E3"><v>3</v></c><c r="F3"><v>0.00001</v></c><c r="G3" t="inlineStr"><is><t>25-03-2024</t></is></c></row>'
    )
    _xlsx(path, rows, shared)


def test_decode_workbook_cells(tmp_path):
    path = tmp_path / "one.xlsx"
    _book_one(path)
    header, rows = decode_workbook(path.read_bytes())
    assert header == ["Product ID", "Product Name", "Payment-Method", "phone", "quantity", "price", "transaction_date", "loaded_at"]
    assert rows[0] == ["100042", "Laptop ", " cash ", "9876543210", "2.0", "2102.99", "2024-03-15", "2024-03-16 01:00:00"]
    assert rows[1] == ["100001", None, None, "", "3", "0.00001", "25-03-2024"]


def test_read_workbooks_types_rows(spark, tmp_path):
    folder = tmp_path / "drops"
    folder.mkdir()
    _book_one(folder / "one.xlsx")
    # A second workbook on the 1904 date system, with only some of the columns.
    _xlsx(
        folder / "two.xlsx",
        '<row r="1"><c r="A1" t="inlineStr"><is><t>loaded_at</t></is></c><c r="B1" t="inlineStr"><is><t>quantity</t></is></c></row>'
        '<row r="2"><c r="A2" s="2"><v>43905.5</v></c><c r="B2" t="inlineStr"><is><t>two</t></is></c></row>',
        [],
        date1904=True,
    )
    (folder / "notes.txt").write_text("not a workbook")
    df = read_workbooks(spark, str(folder))
    assert df.columns[0] == "source_file" and df.columns[1:] == [
        "transaction_id", "product_id", "product_name", "category", "city", "payment_method", "sales_channel",
        "customer_name", "customer_email", "customer_phone", "email", "phone", "quantity", "price", "discount",
        "transaction_date", "loaded_at",
    ]
    rows = sorted(df.collect(), key=lambda r: (r.source_file, r.product_id or 0))
    one_a, one_b = [r for r in rows if r.source_file.endswith("one.xlsx")]
    assert (one_a.product_id, one_a.product_name, one_a.payment_method, one_a.phone) == (100001, None, None, "")
    assert (one_b.product_id, one_b.product_name, one_b.payment_method, one_b.phone) == (100042, "Laptop ", " cash ", "9876543210")
    assert (one_b.quantity, one_b.price, one_b.transaction_date) == (2, 2102.99, "2024-03-15")
    assert one_b.loaded_at == dt.datetime(2024, 3, 16, 1, 0)
    assert (one_a.quantity, one_a.price) == (3, 0.00001)
    two = [r for r in rows if r.source_file.endswith("two.xlsx")][0]
    # Serial 43905.5 on the 1904 system is 45367.5 on the 1900 system: 16 March 2024, noon.
    assert two.loaded_at == dt.datetime(2024, 3, 16, 12, 0) and two.quantity is None


# Made-up rows in the form that spreadsheet programs write.
PLAIN_ROWS = (
    '<row r="1" spans="1:4" x:dyDescent="0.25"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>city</t></is></c><c r="D1" t="str"><v>a &amp; b</v></c></row>'
    '<row r="2"><c r="A2" s="1"><v>45366</v></c><c r="B2" s="2"/><c r="C2" t="b"><v>1</v></c><c r="D2" t="inlineStr"><is><t xml:space="preserve"> &amp;lt; > &lt;c </t></is></c></row>'
    '<row r="3"></row><row r="4"><c r="AB4"><v>1E3</v></c><c r="AC4" t="inlineStr"><is><t></t></is></c></row>'
)
#: Rows that only an XML parser reads right: comments, formatted text, formulas, numbered characters, cells without a place, rows without an end.
OTHER_ROWS = (
    "<row r=\"5\"><!-- <c r='A5'><v>1</v></c></row> --><c r=\"B5\"><v>2</v></c></row>",
    '<row r="5"><c r="A5" t="inlineStr"><is><r><t>rich </t></r><r><t>text</t></r></is></c></row>',
    '<row r="5"><c r="A5"><f>1+1</f><v>2</v></c></row>',
    '<row r="5"><c r="A5" t="inlineStr"><is><t>&#233;</t></is></c></row>',
    '<row r="5"><c><v>7</v></c><c><v>8</v></c></row>',
    '<row r="5"/><row r="6"><c r="A6"><v>3</v></c></row>',
)


def _by_columns(path) -> tuple[int, list[list[str | None]]]:
    pieces = list(workbooks._sheet_columns(workbooks._open_workbook(path.read_bytes())))
    rows = [[c[i].as_py() for c in columns] for count, columns in pieces for i in range(count)]
    return len(pieces), [r[: max((i + 1 for i, v in enumerate(r) if v is not None), default=0)] for r in rows]


@pytest.mark.parametrize("other", ["", *OTHER_ROWS])
@pytest.mark.parametrize("piece_bytes", [150, 4_000_000])
def test_columns_equal_cells_read_one_by_one(tmp_path, monkeypatch, other, piece_bytes):
    monkeypatch.setattr(workbooks, "PIECE_BYTES", piece_bytes)
    path = tmp_path / "rows.xlsx"
    _xlsx(path, PLAIN_ROWS.replace("x:dyDescent", "height") + other, ["<si><t>sold &lt;on&gt;</t></si>"])
    header, rows = decode_workbook(path.read_bytes())
    _pieces, found = _by_columns(path)
    assert found[0] == ["sold <on>", "city", None, "a & b"] and header == ["sold <on>", "city", "", "a & b"]
    assert found[1] == ["2024-03-15", None, "true", " &lt; > <c "]
    assert found[1:] == rows


def test_plain_sheets_need_no_xml_elements(tmp_path, monkeypatch):
    path = tmp_path / "plain.xlsx"
    _xlsx(path, PLAIN_ROWS, ["<si><t>sold</t></si>"])
    monkeypatch.setattr(workbooks, "_element_rows", lambda book: pytest.fail("read cell by cell"))
    assert len(_by_columns(path)[1]) == 4
