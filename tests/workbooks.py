"""Hand-built workbooks for reader tests: one sheet, cells given per row as
numbers, inline strings, shared strings or rich-text shared strings."""

from __future__ import annotations

import zipfile
from xml.sax.saxutils import escape

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL_NS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG_NS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


class Shared(str):
    """Text stored in the shared string table."""


class Rich(str):
    """Shared text stored as two rich-text runs."""


def _col(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def write(path: str, rows: dict[int, list], sheet_name: str = "Datos") -> None:
    """``rows`` maps a 0-based sheet row to its cells (None is empty)."""
    shared: list[str] = []
    lines = []
    for r in sorted(rows):
        cells = []
        for j, v in enumerate(rows[r]):
            ref = f"{_col(j)}{r + 1}"
            if v is None:
                continue
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                cells.append(f'<c r="{ref}"><v>{v!r}</v></c>')
            elif isinstance(v, (Shared, Rich)):
                shared.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
        lines.append(f'<row r="{r + 1}">{"".join(cells)}</row>')
    items = []
    for s in shared:
        if isinstance(s, Rich):
            half = len(s) // 2
            items.append(
                f'<si><r><t xml:space="preserve">{escape(s[:half])}</t></r>'
                f'<r><t xml:space="preserve">{escape(s[half:])}</t></r></si>'
            )
        else:
            items.append(f'<si><t xml:space="preserve">{escape(s)}</t></si>')
    parts = {
        "[Content_Types].xml": '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "xl/workbook.xml": f'<workbook {NS} {REL_NS}><sheets><sheet name="{sheet_name}" sheetId="1" r:id="rId7"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships {PKG_NS}><Relationship Id="rId7" Type="worksheet" Target="worksheets/datos.xml"/></Relationships>'
        ),
        "xl/worksheets/datos.xml": f'<worksheet {NS}><sheetData>{"".join(lines)}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst {NS}>{"".join(items)}</sst>',
    }
    with zipfile.ZipFile(path, "w") as z:
        for name, body in parts.items():
            z.writestr(name, body)
