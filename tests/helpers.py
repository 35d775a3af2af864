"""Comparison helpers for tests."""

import datetime as dt
import decimal
import math
import zipfile
from xml.sax.saxutils import escape


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def assert_same_rows(left, right):
    a, b = rows_of(left), rows_of(right)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} rows"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"


_MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_workbook(path, sheets):
    """A small workbook of text cells: {sheet name: rows, the header first}."""
    names = "".join(f'<sheet name="{escape(n)}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets, 1))
    targets = "".join(f'<Relationship Id="r{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1))
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {_MAIN} xmlns:r="{_LINKS}"><sheets>{names}</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{targets}</Relationships>')
        for i, rows in enumerate(sheets.values(), 1):
            cells = ["".join("<c/>" if t is None else f'<c t="inlineStr"><is><t xml:space="preserve">{escape(t)}</t></is></c>' for t in row) for row in rows]
            zf.writestr(f"xl/worksheets/sheet{i}.xml", f"<worksheet {_MAIN}><sheetData>{''.join(f'<row>{c}</row>' for c in cells)}</sheetData></worksheet>")
