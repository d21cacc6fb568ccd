"""Workbook decoding on a tiny hand-built .xlsx: shared and inline strings, skipped cells, booleans."""

from __future__ import annotations

import io
import os
import zipfile

from airshed import jobs
from airshed.sources import workbook

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _xlsx(sheet_rows: str, shared: list[str]) -> bytes:
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {NS}><sheets><sheet name="S" sheetId="1"/></sheets></workbook>')
        zf.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData>{sheet_rows}</sheetData></worksheet>")
    return buf.getvalue()


# A made-up census sheet: three title rows, the header, two data rows, two footer rows.
ROWS = (
    '<row r="1"><c r="A1" t="inlineStr"><is><t>Made-up title</t></is></c></row>'
    '<row r="2"><c r="A2" t="inlineStr"><is><t>Made-up source</t></is></c></row>'
    '<row r="3"/>'
    '<row r="4"><c r="A4" t="s"><v>0</v></c><c r="B4" t="s"><v>1</v></c><c r="C4" t="s"><v>2</v></c>'
    '<c r="D4"><v>2021</v></c><c r="E4" t="s"><v>3</v></c></row>'
    '<row r="5"><c r="A5" t="s"><v>4</v></c><c r="B5" t="inlineStr"><is><t>Alpha Province</t></is></c>'
    '<c r="C5" t="s"><v>5</v></c><c r="D5"><v>900</v></c><c r="E5"><v>1000.5</v></c></row>'
    '<row r="6"><c r="B6" t="inlineStr"><is><t>Beta Province</t></is></c><c r="C6" t="s"><v>5</v></c>'
    '<c r="E6"><v>7</v></c></row>'
    '<row r="7"><c r="A7" t="b"><v>1</v></c></row>'
    '<row r="8"><c r="A8" t="inlineStr"><is><t>Made-up footer</t></is></c></row>'
)
SHARED = ["Region", "Province", "Age group", "2022", "North", "Total"]


def test_decode_first_sheet_cells():
    rows = dict(workbook.decode_first_sheet(_xlsx(ROWS, SHARED)))
    assert rows[4] == ["Region", "Province", "Age group", "2021", "2022"]
    assert rows[6] == [None, "Beta Province", "Total", None, "7"]
    assert rows[7] == ["TRUE"]
    assert rows[3] == []


def test_census_rows_from_a_folder(spark, tmp_path):
    with open(os.path.join(tmp_path, "census.xlsx"), "wb") as f:
        f.write(_xlsx(ROWS, SHARED))
    sheet = workbook.read_workbooks(spark, str(tmp_path))
    out = workbook.census_sheet_rows(sheet).drop("path")
    assert out.columns == ["row_no", "region", "province", "age_group", "y2021", "y2022"]
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(5, "North", "Alpha Province", "Total", 900.0, 1000.5), (6, None, "Beta Province", "Total", None, 7.0)]


def test_workbooks_are_read_by_their_own_headers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "new_run_dir", lambda spark, prefix: f"{tmp_path}/run")
    whole = _xlsx(ROWS, SHARED)
    # Other made-up years in other places, and a copy cut off on purpose.
    other = _xlsx(ROWS, ["Region", "Age group", "Province", "2019 ", "North", "Total"])
    rows = [(1, whole), (2, other), (3, whole[:200]), (4, None), (5, _xlsx(ROWS[: ROWS.index('<row r="4">')], SHARED))]
    spark.createDataFrame(rows, "file_id bigint, content binary").write.parquet(f"{tmp_path}/census_workbooks.parquet")
    out = jobs.read_census_workbook(spark, str(tmp_path))
    columns = ["file_id", "row_no", "region", "province", "age_group", "y2019", "y2021", "y2022"]
    assert sorted(out.columns) == sorted(columns)
    out = out.select(columns)
    assert sorted(map(tuple, out.collect()), key=lambda r: r[:2]) == [
        (1, 5, "North", "Alpha Province", "Total", None, 900.0, 1000.5),
        (1, 6, None, "Beta Province", "Total", None, None, 7.0),
        (2, 5, "North", "Total", "Alpha Province", 1000.5, 900.0, None),
        (2, 6, None, "Total", "Beta Province", 7.0, None, None),
    ]
    unusable = {r.file_id: r.reason for r in spark.read.parquet(f"{tmp_path}/run/unusable_files").collect()}
    assert sorted(unusable) == [3, 4, 5] and "BadZipFile" in unusable[3]
