"""Round trips through the CSV sink and sources, the workbook source, and display formats."""

import datetime as dt
import gzip
import io
import zipfile
from casewatch.sources import workbooks


def _workbook(path, cells, shared):
    sheet = "".join(f'<row r="{r}">{"".join(cs)}</row>' for r, cs in cells)
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="r"><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                                       "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships><Relationship Id="rId1" Type="w" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{sheet}</sheetData></worksheet>")
        zf.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")


def test_workbooks(spark, tmp_path):
    # two made-up workbooks with columns in different orders, an absent cell and an inline string
    _workbook(tmp_path / "a.xlsx", [
        (1, ['<c r="A1" t="s"><v>0</v></c>', '<c r="B1" t="s"><v>1</v></c>', '<c r="C1" t="s"><v>2</v></c>']),
        (2, ['<c r="A2"><v>7</v></c>', '<c r="B2" t="inlineStr"><is><t xml:space="preserve"> North &amp; co </t></is></c>',
             '<c r="C2"><v>45292</v></c>']),
        (3, ['<c r="A3"><v>8</v></c>', '<c r="C3"><v>45293</v></c>']),
    ], ["assessment_id", "district", "assessed_on"])
    _workbook(tmp_path / "b.xlsx", [
        (1, ['<c r="A1" t="s"><v>0</v></c>', '<c r="B1" t="s"><v>1</v></c>', '<c r="C1" t="s"><v>2</v></c>']),
        (2, ['<c r="A2" t="s"><v>3</v></c>', '<c r="B2"><v>9</v></c>', '<c r="C2"><v>1.5</v></c>']),
    ], ["district", "assessment_id", "monthly_mean", "South"])
    rows = {r.assessment_id: r for r in workbooks.read_risk_workbooks(spark, str(tmp_path)).collect()}
    assert rows[7].district == " North & co " and rows[7].assessed_on == dt.date(2024, 1, 1)
    assert rows[8].district is None and rows[8].assessed_on == dt.date(2024, 1, 2)
    assert rows[9].district == "South" and rows[9].monthly_mean == 1.5 and rows[9].assessed_on is None


def test_dominant_workbooks(spark, tmp_path):
    # a made-up top-disease workbook with a shared and an inline disease name
    _workbook(tmp_path / "top.xlsx", [
        (1, ['<c r="A1" t="s"><v>0</v></c>', '<c r="B1" t="s"><v>1</v></c>', '<c r="C1" t="s"><v>2</v></c>']),
        (2, ['<c r="A2"><v>1</v></c>', '<c r="B2" t="s"><v>3</v></c>', '<c r="C2"><v>243719</v></c>']),
        (3, ['<c r="A3"><v>2</v></c>', '<c r="B3" t="inlineStr"><is><r><t>Digestive </t></r><r><t>system</t></r></is></c>',
             '<c r="C3"><v>1.5E5</v></c>']),
    ], ["rank", "disease", "total_cases", "Respiratory"])
    rows = sorted(tuple(r) for r in workbooks.read_dominant_workbooks(spark, str(tmp_path)).collect())
    assert rows == [(1, "Respiratory", 243719), (2, "Digestive system", 150000)]
