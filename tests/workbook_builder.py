"""Build small .xlsx workbooks in memory for tests (made-up content)."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def cell_xml(ref: str, value, shared: list[str]) -> str:
    """One cell. ``value`` kinds: str (shared string), ('inline', s), int/float
    (number), ('date', serial), bool, ('formula', f, cached or None)."""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    if isinstance(value, str):
        shared.append(value)
        return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
    kind = value[0]
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t>{escape(value[1])}</t></is></c>'
    if kind == "date":
        return f'<c r="{ref}" s="1"><v>{value[1]}</v></c>'
    if kind == "formula":
        cached = "" if value[2] is None else f"<v>{value[2]}</v>"
        return f'<c r="{ref}"><f>{escape(value[1])}</f>{cached}</c>'
    raise ValueError(kind)


def workbook(rows: dict[int, dict[int, object]], second_sheet: bool = False) -> bytes:
    """A workbook whose first sheet holds ``rows`` ({row: {col: value}}, 1-based rows,
    0-based columns)."""
    shared: list[str] = []
    row_xml = []
    for r in sorted(rows):
        cells = "".join(cell_xml(f"{_col_letter(c)}{r}", v, shared)
                        for c, v in sorted(rows[r].items()))
        row_xml.append(f'<row r="{r}">{cells}</row>')
    sheet = (f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}">'
             f'<sheetData>{"".join(row_xml)}</sheetData></worksheet>')
    other = (f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}">'
             f'<sheetData><row r="1"><c r="A1"><v>99</v></c></row></sheetData></worksheet>')
    sheets = '<sheet name="Invoice" sheetId="1" r:id="rId1"/>'
    rels = f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
    if second_sheet:
        sheets += '<sheet name="Other" sheetId="2" r:id="rId2"/>'
        rels += f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="worksheets/sheet2.xml"/>'
    wb = (f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{MAIN}" xmlns:r="{REL}">'
          f'<sheets>{sheets}</sheets></workbook>')
    sst = (f'<?xml version="1.0" encoding="UTF-8"?><sst xmlns="{MAIN}">'
           + "".join(f"<si><t>{escape(s)}</t></si>" for s in shared) + "</sst>")
    styles = (f'<?xml version="1.0" encoding="UTF-8"?><styleSheet xmlns="{MAIN}">'
              '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{PKG}">{rels}'
                   "</Relationships>")
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        if second_sheet:
            z.writestr("xl/worksheets/sheet2.xml", other)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/styles.xml", styles)
    return buf.getvalue()


def invoice_workbook(invoice: str, lines: int, blank_row_at: int | None = None) -> bytes:
    """An invoice export: ``lines`` rows of 244 cells with a few business fields."""
    rows = {}
    r = 1
    for i in range(lines):
        if blank_row_at is not None and r == blank_row_at:
            r += 1
        rows[r] = {2: "ACCT1", 4: "2025-08-23", 5: invoice, 11: "2025-08-22",
                   20: f"T{invoice}{i % 3}", 34: "SHP", 35: "MAN", 44: "3", 45: "Ground",
                   52: round(10.5 + i, 2), 243: " pad "}
        r += 1
    return workbook(rows)
