"""Readers and writers at the edges, on small files the tests write.

The workbook, CSV and team names below are made up for the tests.
"""

import io
import os
import tempfile
import zipfile
from decimal import Decimal

import pytest
from touchline.sources import csv_files, export, workbooks
from touchline.operators import standings as st
from touchline.schemas import MATCHES

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _tiny_workbook(path):
    sheet = (
        f'<worksheet {NS}><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>FT</t></is></c></row>'
        '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="C2" t="inlineStr"><is><t xml:space="preserve">2-1 </t></is></c></row>'
        '<row r="3"><c r="B3" t="s"><v>3</v></c><c r="C3"><v>3</v></c></row>'
        "</sheetData></worksheet>"
    )
    strings = (
        f'<sst {NS}><si><t>Date</t></si><si><t>Team 1</t></si><si><t xml:space="preserve">(Sat) 5 Sep 2020 (W36)</t></si>'
        "<si><r><t>Unión </t></r><r><t>Sur (1)</t></r></si></sst>"
    )
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook {NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="2020-21 " sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
        zf.writestr("xl/sharedStrings.xml", strings)


def test_workbook_scan_reads_shared_inline_and_rich_text(spark):
    folder = tempfile.mkdtemp(prefix="wb-", dir=spark.conf.get("spark.checkpoint.dir"))
    _tiny_workbook(os.path.join(folder, "Liga Prueba.xlsx"))
    rows = workbooks.workbook_rows(workbooks.scan_workbooks(spark, folder)).orderBy("row_num").collect()
    assert [(r.file_name, r.sheet_name, r.row_num) for r in rows] == [("Liga Prueba.xlsx", "2020-21 ", 1), ("Liga Prueba.xlsx", "2020-21 ", 2)]
    assert (rows[0].date_text, rows[0].team_1, rows[0].ft) == ("(Sat) 5 Sep 2020 (W36)", None, "2-1 ")
    assert (rows[1].date_text, rows[1].team_1, rows[1].ft, rows[1].ht) == (None, "Unión Sur (1)", "3", None)


def test_csv_scan_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir=spark.conf.get("spark.checkpoint.dir"))
    body = 'Team,Investment required,Profit per goal\r\n"Norte ","$1,000.00 ","NA"\r\n"Say ""Sur""",,"$5.00 "'
    with open(os.path.join(folder, "terms.csv"), "w", newline="") as f:
        f.write(body)
    rows = csv_files.terms_rows(csv_files.scan_csv(spark, folder)).orderBy("row_num").collect()
    assert [tuple(r) for r in rows] == [
        ("terms.csv", 1, "Norte ", "$1,000.00 ", "NA"),
        ("terms.csv", 2, 'Say "Sur"', None, "$5.00 "),
    ]


def test_export_season_formats_and_blank_season(spark):
    import datetime as dt

    import pytest

    matches = spark.createDataFrame(
        [("2020-21", dt.date(2020, 9, 1), "B", "A", None, None, 2, 0), ("2020-21", dt.date(2020, 9, 8), "A", "B", None, None, 1, None)],
        MATCHES,
    )
    out = tempfile.mkdtemp(prefix="exp-", dir=spark.conf.get("spark.checkpoint.dir"))
    path = export.export_season(st.season_table(matches, " 2020-21 "), " 2020-21 ", out)
    rows = [tuple(r) for r in export.read_export(spark, path).collect()]
    assert rows == [("2020-21", "A", "0", "2", None, "0", "0", "1", "1", "0.00"), ("2020-21", "B", "3", "2", "1", "0", "1", "0", None, "50.00")]
    with pytest.raises(ValueError):
        export.export_season(st.standings(matches), "  ", out)
    assert Decimal("50.00") == Decimal(rows[1][-1])


@pytest.mark.parametrize(
    "odd, texts",
    [
        ('<row r="3"><c r="A3"><v>5 &lt; 6 &#233;</v></c><c r="B3" s="1"/></row>', {"h": "5 < 6 \u00e9"}),
        ('<row r="3" spans="1:2"><c r="B3" t="str"><f>A1&amp;"x"</f><v></v></c></row>', {"k": ""}),
        ('<row r="3"><!-- </row> --><c><v>1</v></c><c><v>2</v></c></row>', {"h": "1", "k": "2"}),
        ('<row r="3"><c r="A3" t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r><rPh sb="0" eb="1"><t>c</t></rPh></is></c></row>', {"h": "ab"}),
        ("<row r='3'><c t='s' r='B3'><v>0</v></c></row>", {"k": "h"}),
    ],
)
def test_rows_in_any_form_are_read_once_and_in_order(odd, texts):
    main, rel = "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    head = '<?xml version="1.0" encoding="UTF-8"?>'
    plain = '<row r="{0}"><c r="A{0}" t="inlineStr"><is><t>{0}</t></is></c></row>'
    rows = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>' + plain.format(2) + odd + "".join(plain.format(r) for r in range(4, 3000))
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="s" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="a" Target="worksheets/1.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{main}"><si><t>h</t></si><si><t>k</t></si></sst>',
        "xl/worksheets/1.xml": f'{head}<worksheet xmlns="{main}"><sheetData>{rows}</sheetData><pageMargins left="1"/></worksheet>',
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    found = list(workbooks.read_workbook(content.getvalue()))
    assert found[:2] == [("s", 1, {"h": "2"}), ("s", 2, texts)]
    assert found[2:] == [("s", r - 1, {"h": str(r)}) for r in range(4, 3000)]
