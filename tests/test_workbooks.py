"""Scanning .xlsx files into the cell grid; the workbooks are made up and written by the test."""

import datetime as dt
import os
import tempfile
import zipfile

import pandas as pd

from quotaflow.operators import ingest
from quotaflow.sources import workbooks
from quotaflow.sources.workbooks import scan_workbooks

M = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def serial(d):
    return (d - dt.date(1899, 12, 30)).days


def write_xlsx(path, rows, strings):
    """A minimal workbook: one active sheet, shared strings, style 1 showing dates."""
    sheet_rows = []
    for r, cells in rows:
        xml_cells = "".join(f'<c r="{ref}{r}"{attrs}>{body}</c>' for ref, attrs, body in cells)
        sheet_rows.append(f'<row r="{r}">{xml_cells}</row>')
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{M}" xmlns:r="{R}"><bookViews><workbookView activeTab="0"/></bookViews>'
                           f'<sheets><sheet name="Sales" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{M}">' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>",
        "xl/styles.xml": f'<styleSheet xmlns="{M}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{M}"><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>',
    }
    with zipfile.ZipFile(path, "w") as zf:
        for name, xml in parts.items():
            zf.writestr(name, xml)


def test_scan_and_ingest(spark):
    folder = tempfile.mkdtemp(prefix="quotaflow-xlsx-")
    strings = ["Stockist Code", "Bill Date", "Net Value", "S001", "Made-up report"]

    def s(i):
        return (' t="s"', f"<v>{i}</v>")

    rows = [
        (1, [("A", *s(4))]),
        (3, [("A", *s(0)), ("B", *s(1)), ("D", *s(2))]),
        (4, [("A", *s(3)), ("B", ' s="1"', f"<v>{serial(dt.date(2026, 4, 3))}</v>"), ("C", ' t="b"', "<v>1</v>"),
             ("D", "", "<v>1250.5</v>"), ("E", ' t="inlineStr"', "<is><t>note</t></is>")]),
    ]
    write_xlsx(os.path.join(folder, "a.xlsx"), rows, strings)
    with open(os.path.join(folder, "b.xlsx"), "wb") as f:
        f.write(b"not a zip file")
    grid = scan_workbooks(spark, folder)
    got = {(r.file_seq, r.row_no): (r.sheet, None if r.cells is None else [(c.text, c.kind) for c in r.cells])
           for r in grid.collect()}
    assert got[(0, 4)] == ("Sales", [("S001", "text"), ("2026-04-03", "date"), ("TRUE", "bool"), ("1250.5", "number"),
                                     ("note", "text")])
    assert got[(0, 3)][1] == [("Stockist Code", "text"), ("Bill Date", "text"), (None, "empty"), ("Net Value", "text")]
    assert got[(1, 0)] == (None, None)
    typed = ingest.ingest_sales_workbooks(grid).collect()
    assert [(r.stockist_code, r.bill_date, r.amount, r.period_year, r.period_month) for r in typed] == [
        ("S001", dt.date(2026, 4, 3), 1250.5, 2026, 1)]


def test_a_missing_shared_string_is_reported(spark):
    folder = tempfile.mkdtemp(prefix="quotaflow-xlsx-")
    # deliberately corrupted for this test: the cell names a string that the workbook lacks
    write_xlsx(os.path.join(folder, "a.xlsx"), [(1, [("A", ' t="s"', "<v>7</v>")])], ["only one"])
    assert [(r.file_seq, r.sheet, r.cells) for r in scan_workbooks(spark, folder).collect()] == [(0, None, None)]


def scanned(spark, folder):
    return {(os.path.basename(r.file), r.row_no): None if r.cells is None else [tuple(c) for c in r.cells] for r in scan_workbooks(spark, folder).collect()}


def test_a_cell_that_makes_no_sense_is_reported_and_the_rest_kept(spark):
    folder = tempfile.mkdtemp(prefix="quotaflow-xlsx-")
    # deliberately corrupted for this test: day numbers beyond any calendar, a number that is none
    rows = [(2, [("A", ' s="1"', "<v>1e300</v>"), ("B", "", "<v>5</v>")]), (3, [("A", ' s="1"', "<v>nan</v>"), ("B", "", "<v>5,0</v>")]), (4, [("A", ' s="1"', "<v>46115.4375</v>"), ("C", "", "")])]
    write_xlsx(os.path.join(folder, "a.xlsx"), rows, [])
    assert scanned(spark, folder) == {
        ("a.xlsx", 2): [("1e300", "unreadable"), ("5", "number")],
        ("a.xlsx", 3): [("nan", "unreadable"), ("5,0", "unreadable")],
        ("a.xlsx", 4): [("2026-04-03 10:30:00", "date")],
    }
    faults = workbooks.unreadable_parts(scan_workbooks(spark, folder)).collect()
    assert sorted((r.row_no, r.column, r.text) for r in faults) == [(2, 1, "1e300"), (3, 1, "nan"), (3, 2, "5,0")]


def test_a_file_damaged_behind_its_first_rows_gives_none_of_them(spark):
    folder = tempfile.mkdtemp(prefix="quotaflow-xlsx-")
    # deliberately corrupted for this test: the last row is cut off within a tag
    write_xlsx(os.path.join(folder, "a.xlsx"), [(i, [("A", "", f"<v>{i}</v>")]) for i in range(1, 3000)] + [(3000, [("A", "", "<v")])], [])
    write_xlsx(os.path.join(folder, "b.xlsx"), [(1, [("A", "", "<v>1</v>")])], [])
    assert scanned(spark, folder) == {("a.xlsx", 0): None, ("b.xlsx", 1): [("1", "number")]}
    assert [(r.file_seq, r.row_no, r.column) for r in workbooks.unreadable_parts(scan_workbooks(spark, folder)).collect()] == [(0, 0, None)]


def test_rows_leave_in_small_batches():
    path = os.path.join(tempfile.mkdtemp(prefix="quotaflow-xlsx-"), "a.xlsx")
    write_xlsx(path, [(i, [("B", "", f"<v>{i}</v>")]) for i in range(1, 2501)], [])
    with open(path, "rb") as file:
        files = pd.DataFrame({"path": [path], "file_seq": [7], "content": [file.read()]})
    batches = list(workbooks._parse_files(None)(iter([files])))
    assert [len(batch) for batch in batches] == [1000, 1000, 500]
    assert pd.concat(batches)["row_no"].tolist() == list(range(1, 2501))


def test_a_sheet_is_read_once_though_its_rows_wait_for_the_end(monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="quotaflow-xlsx-"), "a.xlsx")
    write_xlsx(path, [(i, [("B", "", f"<v>{i}</v>")]) for i in range(1, 2501)], [])
    with open(path, "rb") as file:
        files = pd.DataFrame({"path": [path], "file_seq": [7], "content": [file.read()]})
    read, parts = workbooks.sheet_rows, []

    def watched(book, part, *rest):
        parts.append(part)
        return read(book, part, *rest)

    monkeypatch.setattr(workbooks, "sheet_rows", watched)
    for kept_bytes in (1, 1 << 30):
        monkeypatch.setattr(workbooks, "KEPT_BYTES", kept_bytes, raising=False)
        rows = pd.concat(workbooks._parse_files(None)(iter([files])))
        assert [[(cell["text"], cell["kind"]) for cell in cells] for cells in rows["cells"]] == [[(None, "empty"), (str(i), "number")] for i in range(1, 2501)]
    assert parts == ["xl/worksheets/sheet1.xml"] * 2


def test_files_are_numbered_in_path_order(spark):
    paths = [f"/in/{i * 7919 % 500:03d}.xlsx" for i in range(500)]
    numbered = workbooks._numbered(spark.createDataFrame([(path,) for path in paths], "path string").repartition(5)).collect()
    assert [r.path for r in sorted(numbered, key=lambda r: r.file_seq)] == sorted(paths)
    assert sorted(r.file_seq for r in numbered) == list(range(500))
