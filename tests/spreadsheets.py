"""Build small ``.xlsx`` workbooks for tests."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape

HEADER = (
    "client_id",
    "sum",
    "status",
    "sale",
    "new/current",
    "document",
    "receiving_date",
)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook(
    rows: Sequence[Sequence] | Mapping[int, Sequence], inline: bool = False
) -> bytes:
    """Build a workbook with ``rows`` in its first sheet, starting at row 1 or keyed by row number.

    Strings are written as text cells and other non-null values as numeric cells.
    """
    shared_strings: list[str] = []

    def render_cell(row_number: int, col_index: int, value: object) -> str:
        address = f"{chr(ord('A') + col_index // 26 - 1) if col_index >= 26 else ''}{chr(ord('A') + col_index % 26)}{row_number}"
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if inline:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = [
            render_cell(row_number, col_index, value)
            for col_index, value in enumerate(values)
            if value is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    numbered_rows = rows.items() if isinstance(rows, Mapping) else enumerate(rows, 1)
    return build_workbook_from_xml(
        "".join(render_row(*row) for row in numbered_rows), "".join(shared_strings)
    )


def build_workbook_from_xml(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build a workbook from its first sheet's row XML. That sheet is stored second, after an empty draft sheet."""

    def render_relationships(*targets: tuple[str, str]) -> str:
        elements = [
            f'<Relationship Id="{path}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
            for rel_type, path in targets
        ]
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheets_xml = '<sheet name="Deals" r:id="/xl/worksheets/sheet2.xml"/><sheet name="Draft" r:id="worksheets/sheet1.xml"/>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
