import csv
import io
import os
import zipfile
from datetime import date
from decimal import Decimal

import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T
from apportion.sources import export_report, read_stage, write_stage
from apportion.sources.workbook import decode_workbooks, read_sheet_rows, read_workbook_sheet


def test_stage_and_report_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([("a", 1, b"\x00\x01"), ("b", None, None)], "k string, v bigint, g binary")
    path = write_stage(df, os.path.join(scratch_dir, "stage"))
    back = read_stage(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    report = export_report(df.drop("g"), os.path.join(scratch_dir, "report"), single_file=True)
    files = [f for f in os.listdir(report) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(report, files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "k,v"


def _xlsx(sheets):
    """A tiny workbook with inline strings; the rows are made up for the test."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
        rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
        entries = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml", f"<workbook {ns} {rel_ns}><sheets>{entries}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f"{rels}</Relationships>")
        for i, rows in enumerate(sheets.values(), 1):
            body = []
            for r, row in enumerate(rows, 1):
                cells = []
                for c, v in enumerate(row):
                    ref = f"{chr(65 + c)}{r}"
                    if v is None:
                        continue
                    if isinstance(v, str):
                        cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
                    else:
                        cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                body.append(f'<row r="{r}">{"".join(cells)}</row>')
            z.writestr(f"xl/worksheets/sheet{i}.xml", f"<worksheet {ns}><sheetData>{''.join(body)}</sheetData></worksheet>")
    return buf.getvalue()


def test_workbook_sheet_by_name(spark, scratch_dir):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("censuspop2010", T.LongType()),
                           T.StructField("gloves", T.LongType())])
    books = {
        "a.xlsx": {"other": [["x"]], "combined": [["Name", "Censuspop2010", "Gloves"], ["Ohio", 100, None],
                                                  ["Utah", 7, 3]]},
        "b.xlsx": {"combined": [["Name", "Gloves"], ["Guam", 1]]},
    }
    for name, sheets in books.items():
        with open(os.path.join(scratch_dir, name), "wb") as fh:
            fh.write(_xlsx(sheets))
    assert read_sheet_rows(_xlsx(books["a.xlsx"]), "missing") is None
    df = read_workbook_sheet(spark, scratch_dir, "combined", schema)
    rows = sorted(map(tuple, df.collect()))
    assert rows == [("Guam", None, 1), ("Ohio", 100, None), ("Utah", 7, 3)]
    assert df.where(F.col("name") == "Ohio").count() == 1


def test_workbook_codes_become_characters():
    book = _xlsx({"s": [["two_x000D_lines", "_x005F_x000D_", "_xD83D_ my_x_y"]]})
    assert read_sheet_rows(book, "s") == [["two\rlines", "_x000D_", "_xD83D_ my_x_y"]]


def test_workbook_problems_are_reported(spark, scratch_dir):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("gloves", T.LongType())])
    files = spark.createDataFrame([
        ("good.xlsx", _xlsx({"combined": [["Name", "Gloves"], ["Ohio", 5], ["Utah", "n/a"], [7, 1]]})),
        ("other.xlsx", _xlsx({"elsewhere": [["Name"], ["Guam"]]})),
    ], "path string, content binary")
    rows = decode_workbooks(files, "combined", schema)
    good = rows.where("problem is null").select("record.*").orderBy("name").collect()
    assert [tuple(r) for r in good] == [("7", 1), ("Ohio", 5), ("Utah", None)]
    problems = dict(rows.where("problem is not null").select("workbook", "problem").collect())
    assert set(problems) == {"good.xlsx", "other.xlsx"}
    assert "row 3, gloves" in problems["good.xlsx"] and "no sheet" in problems["other.xlsx"]

    with open(os.path.join(scratch_dir, "other.xlsx"), "wb") as fh:
        fh.write(_xlsx({"elsewhere": [["Name"], ["Guam"]]}))
    with pytest.raises(Exception, match="no sheet"):
        read_workbook_sheet(spark, scratch_dir, "combined", schema).collect()
