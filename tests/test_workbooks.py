"""Reading camera workbooks (.xlsx) built by the test."""

import tracemalloc
import zipfile
from pathlib import Path

from roadflow.sources.workbooks import camera_counts_from_workbooks, decode_workbook

CT = ('<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
      '<Default Extension="xml" ContentType="application/xml"/></Types>')
RELS = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>')
BOOK = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
        '<sheet name="Sheet1" sheetId="1" r:id="rId1"/><sheet name="补录" sheetId="2" r:id="rId2"/></sheets></workbook>')
HEAD = ["设备编号", "卡口名称", "卡口方向", "分析时间", "小型汽车号牌", "大型汽车号牌", "其它号牌", "交通流量"]


def _sheet(rows, shared):
    out = []
    for r, values in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(values):
            ref = f"{chr(65 + c)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                cells.append(f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        out.append(f'<row r="{r}">{"".join(cells)}</row>')
    return ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
            + "".join(out) + "</sheetData></worksheet>")


def write_workbook(path, sheets):
    strings = sorted({v for rows in sheets for row in rows for v in row if isinstance(v, str)})
    sst = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
           + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", CT)
        z.writestr("xl/workbook.xml", BOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", sst)
        for i, rows in enumerate(sheets, start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", _sheet(rows, strings))


def test_reads_every_sheet_and_types_cells(spark, scratch):
    # Made-up camera names and counts; 44075.3125 is 2020-09-01 07:30 as an Excel serial.
    s1 = [HEAD, ["K1", " 青岚大道卡口", "南北", 44075.3125, 100, 20, 3, 123],
          ["K1", "青岚大道卡口", "南北", "2020-09-01 07:45:00", 90, None, 1, 95]]
    s2 = [HEAD, ["K2", "松华路口", "东西", 44075.5, -1, 5, 0, 4]]
    write_workbook(f"{scratch}/kakou_20200901.xlsx", [s1, s2])
    rows = sorted(camera_counts_from_workbooks(spark, scratch).collect(), key=lambda r: (r.sheet, r.row_no))
    assert [(r.sheet, r.row_no) for r in rows] == [("Sheet1", 2), ("Sheet1", 3), ("补录", 2)]
    a, b, c = rows
    assert a.workbook == "kakou_20200901.xlsx" and a.camera_name == " 青岚大道卡口"
    assert str(a.analysis_time) == "2020-09-01 07:30:00" and str(b.analysis_time) == "2020-09-01 07:45:00"
    assert (a.small_plates, a.large_plates, a.other_plates, a.total_flow) == (100, 20, 3, 123)
    assert b.large_plates is None and c.small_plates == -1 and c.camera_direction == "东西"
    assert a.loaded_at is not None


def decoded(folder, *sheets):
    write_workbook(f"{folder}/made_up.xlsx", list(sheets))
    return list(decode_workbook(Path(f"{folder}/made_up.xlsx").read_bytes()))


def test_only_row_one_names_columns_and_every_filled_row_counts(scratch):
    nothing, beside = [None] * 3, [None, None, "x"]
    assert decoded(scratch, [["a", "b", None], nothing, ["1", None, None], beside], [nothing, ["a", "b", None]]) == [
        ("Sheet1", 3, {"a": "1"}), ("Sheet1", 4, {}), ("补录", 2, {})]


def test_long_sheets_need_no_more_memory_than_short_ones(scratch):
    peaks = []
    for n in (2_000, 40_000):
        write_workbook(f"{scratch}/{n}.xlsx", [[["a", "b"], *[[i, "x"] for i in range(n)]], []])
        content = Path(f"{scratch}/{n}.xlsx").read_bytes()
        tracemalloc.start()
        assert sum(1 for _ in decode_workbook(content)) == n
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]
