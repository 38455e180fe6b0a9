"""Long sheets are decoded a row at a time."""

from __future__ import annotations

import io
import tracemalloc
import zipfile

from tessera.sources.files import first_sheet_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def test_a_long_sheet_is_never_held_whole():
    rows = "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c><c r="C{i}" t="b"><v>1</v></c></row>' for i in range(1, 40_001))
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}"/>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
    tracemalloc.start()
    count = 0
    for count, row in enumerate(first_sheet_rows(file.getvalue()), 1):
        assert row == [str(count), None, "TRUE"]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 40_000 and peak < len(rows)
