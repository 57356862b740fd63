"""Write small .xlsx workbooks for tests, straight from the Office Open XML parts.

Cells: ``str`` (shared string), ``("inline", text)``, ``("rich", [runs])`` (shared
rich text), ``("formula", expr, cached)``, ``int``/``float`` (number) or ``None``
(absent).  Contents are made up for the tests."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def col_name(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def workbook(sheets: list[tuple[str, list[list]]], merged: list[str] | None = None,
             skip_rows: set[int] | None = None) -> bytes:
    strings: list[str] = []
    index: dict[str, int] = {}

    def shared(xml: str) -> int:
        if xml not in index:
            index[xml] = len(strings)
            strings.append(xml)
        return index[xml]

    sheet_xml = []
    for sn, (_, rows) in enumerate(sheets):
        out = [f'<?xml version="1.0" encoding="UTF-8"?><worksheet {NS}><sheetData>']
        for r, cells in enumerate(rows, start=1):
            if skip_rows and r in skip_rows:
                continue
            out.append(f'<row r="{r}">')
            for c, v in enumerate(cells):
                ref = f"{col_name(c)}{r}"
                if v is None:
                    continue
                if isinstance(v, str):
                    out.append(f'<c r="{ref}" t="s"><v>{shared(f"<t xml:space=\"preserve\">{escape(v)}</t>")}</v></c>')
                elif isinstance(v, tuple) and v[0] == "inline":
                    out.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v[1])}</t></is></c>')
                elif isinstance(v, tuple) and v[0] == "rich":
                    runs = "".join(f"<r><rPr><b/></rPr><t>{escape(x)}</t></r>" for x in v[1])
                    out.append(f'<c r="{ref}" t="s"><v>{shared(runs + "<rPh><t>x</t></rPh>")}</v></c>')
                elif isinstance(v, tuple) and v[0] == "formula":
                    out.append(f'<c r="{ref}"><f>{escape(v[1])}</f><v>{v[2]}</v></c>')
                else:
                    out.append(f'<c r="{ref}"><v>{v}</v></c>')
            out.append("</row>")
        out.append("</sheetData>")
        if merged and sn == 0:
            out.append(f'<mergeCells count="{len(merged)}">' + "".join(f'<mergeCell ref="{m}"/>' for m in merged) + "</mergeCells>")
        out.append("</worksheet>")
        sheet_xml.append("".join(out))

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("_rels/.rels", '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        sheets_el = "".join(f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 10}"/>' for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<?xml version="1.0"?><workbook {NS}><sheets>{sheets_el}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 10}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        rels += '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings" Target="sharedStrings.xml"/>'
        z.writestr("xl/_rels/workbook.xml.rels", f'<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, x in enumerate(sheet_xml):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", x)
        sst = "".join(f"<si>{s}</si>" for s in strings)
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst {NS} count="{len(strings)}">{sst}</sst>')
    return buf.getvalue()
