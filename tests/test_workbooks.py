"""Decoding statement workbooks: a hand-made workbook (made up for the test)."""

import datetime as dt
import io
import os
import tempfile
import zipfile

from revline.sources import workbooks
from revline.sources.workbooks import account_from_name, read_statement_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"

# the first sheet is stored as sheet7.xml; a second sheet must be ignored
SHEET = f"""<worksheet xmlns="{MAIN}"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>
<c r="D1" t="s"><v>3</v></c><c r="E1" t="s"><v>4</v></c></row>
<row r="2"><c r="A2"><v>45306</v></c><c r="B2" t="inlineStr"><is><t>16/01/2024</t></is></c>
<c r="C2" t="s"><v>5</v></c><c r="D2"><v>250.5</v></c><c r="E2" t="str"><v>EUR</v></c></row>
<row r="3"><c r="A3" t="inlineStr"><is><t> 5-1-2024 </t></is></c><c r="C3" t="s"><v>6</v></c>
<c r="D3"><v>-10</v></c></row>
<row r="5"><c r="B5" t="inlineStr"><is><t>junk</t></is></c><c r="D5" t="inlineStr"><is><t>n/a</t></is></c></row>
</sheetData></worksheet>"""
STRINGS = ["Data operazione", "Data valuta", "Descrizione", "Importo", "Divisa", "Bonifico a Vs Favore", "Pagamenti diversi"]


def _workbook() -> bytes:
    sst = "".join(f"<si><t>{s}</t></si>" for s in STRINGS)
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{R}"><sheets><sheet name="Movimenti" sheetId="1" '
        'r:id="rId3"/><sheet name="Altro" sheetId="2" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PKG}">'
        f'<Relationship Id="rId1" Type="{R}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId3" Type="{R}/worksheet" Target="worksheets/sheet7.xml"/></Relationships>',
        "xl/worksheets/sheet7.xml": SHEET,
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}">{sst}</sst>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, xml in parts.items():
            z.writestr(name, xml)
    return out.getvalue()


def test_account_from_file_name():
    assert account_from_name("EC_305000000017_202401_L002.xlsx") == 305000000017
    assert account_from_name("estratto 42.xlsx") == 42
    assert account_from_name("statement.xlsx") is None


def test_decode_hand_made_workbook(spark):
    folder = tempfile.mkdtemp(prefix="revline-workbooks-")
    with open(os.path.join(folder, "EC_77_202401.xlsx"), "wb") as f:
        f.write(_workbook())
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not a workbook")
    rows = read_statement_workbooks(spark, folder).orderBy("seq").collect()
    assert [r.seq for r in rows] == [-3, -2, -1]
    newest, older, last = rows[2], rows[1], rows[0]
    assert newest.account_id == 77 and newest.file_name == "EC_77_202401.xlsx"
    assert (newest.data_operazione, newest.data_valuta) == ("15/01/2024", "16/01/2024")  # serial 45306
    assert (newest.descrizione, newest.importo, newest.divisa) == ("Bonifico a Vs Favore", 250.5, "EUR")
    assert (older.data_operazione, older.data_valuta, older.importo, older.divisa) == (" 5-1-2024 ", None, -10.0, None)
    assert (last.data_operazione, last.data_valuta, last.descrizione, last.importo) == (None, "junk", None, None)
    assert isinstance(newest.loaded_at, dt.datetime)


def test_amounts_typed_as_text():
    texts = ["-1.234,56", "1234,5", "+12.345.678,90", "-12.5", " 7 ", "1.23,4", "n/a", None]
    assert [workbooks._amount(t) for t in texts] == [-1234.56, 1234.5, 12345678.9, -12.5, 7.0, None, None, None]
