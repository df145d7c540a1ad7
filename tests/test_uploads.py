"""Uploads in every format give the same records; all files and names are made up for the tests."""

import codecs

import pytest
from pyspark.sql import functions as F

from slaframe.operators import treat
from slaframe.sources import uploads, workbooks
from tests.golden import HEADER, MAY, MAY_FILE, golden_tables

ROWS = [
    ["Empresa", "Descrição;longa", "Nota"],
    ["Alfa", 'disse "olá"\r\nlinha 2', " espaço "],
    ["NA", "", "a,b\tc"],
    ["Alfa", "curto"],
    ["x", "y", "z", "a mais"],
    ["", "", ""],
]
WANTED = [
    (1, ["Alfa", 'disse "olá"\r\nlinha 2', " espaço "]),
    (2, [None, None, "a,b\tc"]),
    (3, ["Alfa", "curto", None]),
    (4, ["x", "y", "z"]),
    (5, [None, None, None]),
]


def csv_text(rows, delimiter):
    quoted = lambda cell: '"' + cell.replace('"', '""') + '"' if any(c in cell for c in ';,\t"\n') else cell
    return "\n".join(delimiter.join(map(quoted, cells)) for cells in rows) + "\n"


def test_format_encoding_and_delimiter_do_not_change_the_records(spark, tmp_path):
    (tmp_path / "desk01").mkdir()
    files = {
        "desk01/a.csv": csv_text(ROWS, ";").encode("latin-1"),
        "desk01/b.CSV": codecs.BOM_UTF8 + csv_text(ROWS, ",").encode(),
        "c.csv": csv_text(ROWS, "\t").encode("utf-16"),
        "d.xlsx": workbooks.write_workbook({"Um": ROWS, "Dois": [["outra"]]}),
        "only header.csv": "\ufeffEmpresa;De".encode(),
        "broken.xlsx": b"no zip archive",
        "old.xls": b"\xd0\xcf\x11\xe0",
        "empty.csv": b"\r\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    found = uploads.read_uploads(spark, str(tmp_path))
    listed = {row.file_name: row for row in found.files.collect()}
    assert set(listed) == set(files)
    assert {name: (row.encoding, row.delimiter) for name, row in listed.items() if row.file_format == "csv"} == {
        "desk01/a.csv": ("latin-1", ";"), "desk01/b.CSV": ("utf-8", ","), "c.csv": ("utf-16", "\t"), "only header.csv": ("utf-8", ";"), "empty.csv": ("utf-8", ";"),
    }
    assert listed["only header.csv"].header == ["Empresa", "De"]
    assert {name for name, row in listed.items() if row.error} == {"broken.xlsx", "old.xls", "empty.csv"}
    records = uploads.fitted_records(found).orderBy("record_no").collect()
    for name in ("desk01/a.csv", "desk01/b.CSV", "c.csv", "d.xlsx"):
        assert [(row.record_no, row.cells) for row in records if row.file_name == name] == WANTED
        assert listed[name].header == ROWS[0]
    assert {row.file_name for row in records} == {"desk01/a.csv", "desk01/b.CSV", "c.csv", "d.xlsx"}


def test_reports_from_uploaded_files(spark, tmp_path):
    (tmp_path / "desk01").mkdir()
    (tmp_path / "desk01" / "tickets 2026-05.csv").write_bytes(csv_text([HEADER, *[[cell or "" for cell in row] for row in MAY]], ";").encode())
    tables = golden_tables(spark)
    files, rows = uploads.export_tables(uploads.read_uploads(spark, str(tmp_path)))
    columns = ["line_no", *(name for name in treat.TREATED_COLUMNS if name not in ("file_id", "line_no"))]
    treated = lambda tables: sorted(map(str, treat.treated_tickets(tables).select(columns).collect()))
    assert treated(tables.replace(export_files=files, export_rows=rows)) == treated(tables.replace(export_files=tables.export_files.where(F.col("file_id") == MAY_FILE)))


@pytest.mark.parametrize("text", ["_x0041_", "a\r\nb", "\x01", "<&>\"'", " "])
def test_workbooks_keep_every_text(text):
    content = workbooks.write_workbook({"A & B": [[text, None, 3, 45432.5], []]})
    assert list(workbooks.read_first_sheet(content)) == [[text, "", "3", "45432.5"], []]


def test_workbooks_with_shared_texts_and_gaps():
    import io
    import zipfile

    content = io.BytesIO(workbooks.write_workbook({"A": []}))
    name = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    made = io.BytesIO()
    with zipfile.ZipFile(content) as old, zipfile.ZipFile(made, "w") as new:
        for part in old.namelist():
            if "sheet1" not in part:
                new.writestr(part, old.read(part))
        new.writestr("xl/sharedStrings.xml", f"<sst {name}><si><t>um</t></si><si><r><t>do</t></r><r><t>is</t></r></si></sst>")
        new.writestr("xl/worksheets/sheet1.xml", f'<worksheet {name}><sheetData><row><c r="A1" t="s"><v>1</v></c><c r="AB1" t="s"><v>0</v></c></row></sheetData></worksheet>')
    assert list(workbooks.read_first_sheet(made.getvalue())) == [["dois", *[""] * 26, "um"]]


def test_cells_of_a_sheet_in_every_form():
    import io
    import zipfile

    cells = (
        '<c t="inlineStr"><is><r><t>do</t></r><r><t>is &amp; </t></r><rPh sb="0" eb="1"><t>aid</t></rPh></is></c>'
        '<c t="str"><f>A1</f><v>_x0041_b</v></c><c/><c r="E1"><v>4.5</v></c><c t="inlineStr"><is><t>fim</t></is></c>'
    )
    made = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbooks.write_workbook({"A": []}))) as old, zipfile.ZipFile(made, "w") as new:
        for part in old.namelist():
            text = old.read(part).decode()
            new.writestr(part, text.replace("<sheetData>", f"<sheetData>\n <row>{cells}</row><row/>") if "sheet1" in part else text)
    assert list(workbooks.read_first_sheet(made.getvalue())) == [["dois & ", "Ab", "", "", "4.5", "fim"], []]


def test_a_damaged_sheet_is_listed_and_gives_no_records(spark, tmp_path):
    import io
    import zipfile

    made = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbooks.write_workbook({"A": [["x"], ["1"]]}))) as old, zipfile.ZipFile(made, "w") as new:
        for part in old.namelist():
            new.writestr(part, old.read(part).replace(b"</sheetData>", b"") if "sheet1" in part else old.read(part))
    (tmp_path / "cut.xlsx").write_bytes(made.getvalue())
    found = uploads.read_uploads(spark, str(tmp_path))
    assert [(row.header, bool(row.error)) for row in found.files.collect()] == [(None, True)]
    assert found.records.count() == 0
