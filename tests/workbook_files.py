"""Writes small spreadsheet workbooks (zipped XML) for the reader tests."""

import io
import zipfile
from xml.sax.saxutils import escape

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell(ref, value, shared):
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    if value.startswith("inline:"):
        text = escape(value[len("inline:"):], {"\r": "&#13;"})
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
    idx = shared.setdefault(value, len(shared))
    return f'<c r="{ref}" t="s"><v>{idx}</v></c>'


def workbook(header, rows, second_sheet_rows=None):
    """Bytes of an .xlsx whose first sheet has ``header`` then ``rows``.

    Text cells are shared strings unless prefixed ``inline:``; ``None`` is an
    absent cell. The sheets are listed in the workbook in reverse file order.
    """
    shared = {}
    lines = []
    for r, values in enumerate([header, *rows], start=1):
        lines.append(f'<row r="{r}">' + "".join(_cell(f"{_col(c)}{r}", v, shared) for c, v in enumerate(values)) + "</row>")
    sheet = f"<worksheet {NS}><sheetData>{''.join(lines)}</sheetData></worksheet>"
    other = second_sheet_rows or [["id"], [-1]]
    other_lines = [
        f'<row r="{r}">' + "".join(_cell(f"{_col(c)}{r}", v, shared) for c, v in enumerate(vals)) + "</row>"
        for r, vals in enumerate(other, start=1)
    ]
    sheet2 = f"<worksheet {NS}><sheetData>{''.join(other_lines)}</sheetData></worksheet>"
    sst = f"<sst {NS}>" + "".join(
        f'<si><t xml:space="preserve">{escape(s, {chr(13): "&#13;"})}</t></si>' for s in shared
    ) + "</sst>"
    book = (
        f'<workbook {NS} xmlns:r="{REL_NS}"><sheets>'
        '<sheet name="data" sheetId="1" r:id="rId2"/><sheet name="other" sheetId="2" r:id="rId1"/>'
        "</sheets></workbook>"
    )
    rels = (
        f'<Relationships xmlns="{PKG_NS}">'
        f'<Relationship Id="rId1" Type="{REL_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{REL_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        "</Relationships>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/worksheets/sheet1.xml", sheet2)
        zf.writestr("xl/worksheets/sheet2.xml", sheet)
        zf.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()
