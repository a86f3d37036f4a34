"""File readers: declared loads, multi-line CSV, zipped CSV and workbooks, on small files
the tests build themselves."""

import zipfile

import pytest
from tallyframe.sources.archives import read_zip_csv
from tallyframe.session import shared_root
from tallyframe.sources.files import load_csv_exports, read_csv_multiline, read_declared
from tallyframe.sources.typing import safe_names
from tallyframe.sources.workbooks import read_workbooks
from tests.conftest import assert_same_rows


def test_declared_parquet_retypes_by_position(spark, sf0001):
    got = read_declared(spark, f"{sf0001}/dine_menu.parquet", "a bigint, b string, c string")
    assert got.columns == ["a", "b", "c"]


def test_multiline_csv_round_trip(spark, tmp_path):
    # made-up reply bodies for the test: quotes, line breaks, an empty text and a NULL
    text = (
        '"response_id","body"\n'
        '"1","<html>\n<p>said ""later""</p>\n</html>"\n'
        '"2",""\n'
        '"3",\n'
        '"4","{""a"": ""é""}"\n'
    )
    (tmp_path / "part.csv").write_text(text, encoding="utf-8")
    got = {r.response_id: r.body for r in read_csv_multiline(spark, str(tmp_path), "response_id bigint, body string").collect()}
    assert got == {1: '<html>\n<p>said "later"</p>\n</html>', 2: "", 3: None, 4: '{"a": "é"}'}


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)


def test_zip_members_are_read_and_typed(spark, tmp_path):
    _zip(tmp_path / "a.zip", {"one.csv": "k,x,y,s\n1,0.5,10,a\n2,-1e-3,3000000000,b\n", "notes.txt": "skip"})
    _zip(tmp_path / "b.zip", {"two.csv": 'k,x,y,s\n3,,7,"c,d"\n3,2,8,\n'})
    df = read_zip_csv(spark, str(tmp_path))
    assert df.schema.simpleString() == "struct<k:int,x:double,y:bigint,s:string>"
    got = sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0], r[2]))
    assert got == [(1, 0.5, 10, "a"), (2, -0.001, 3000000000, "b"), (3, None, 7, "c,d"), (3, 2.0, 8, None)]


def _workbook(path, rows, shared=None):
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    cells = []
    for n, row in enumerate(rows, start=1):
        parts = "".join(f'<c r="{ref}{n}"{attrs}>{body}</c>' for ref, attrs, body in row)
        cells.append(f'<row r="{n}">{parts}</row>')
    sheet = f'<worksheet {ns}><sheetData>{"".join(cells)}</sheetData></worksheet>'
    book = (
        f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        '<sheets><sheet name="Data" sheetId="1" r:id="rId7"/></sheets></workbook>'
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId7" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
        'relationships/worksheet" Target="worksheets/data.xml"/></Relationships>'
    )
    members = {"xl/workbook.xml": book, "xl/_rels/workbook.xml.rels": rels, "xl/worksheets/data.xml": sheet}
    if shared is not None:
        items = "".join(f"<si><t>{s}</t></si>" for s in shared)
        members["xl/sharedStrings.xml"] = f"<sst {ns}>{items}</sst>"
    _zip(path, members)


def test_workbooks_with_shared_strings_and_gaps(spark, tmp_path):
    shared = ["customer id", "total charges", "tenure", "0001-AB", " ", "12.5"]
    header = [("A", ' t="s"', "<v>0</v>"), ("B", ' t="s"', "<v>1</v>"), ("C", ' t="s"', "<v>2</v>")]
    _workbook(tmp_path / "one.xlsx", [
        header,
        [("A", ' t="s"', "<v>3</v>"), ("B", ' t="s"', "<v>4</v>"), ("C", "", "<v>3</v>")],
        [("A", ' t="inlineStr"', "<is><t>0002-CD</t></is>"), ("C", "", "<v>70</v>")],
    ], shared)
    _workbook(tmp_path / "two.xlsx", [
        header,
        [("A", ' t="s"', "<v>3</v>"), ("B", ' t="s"', "<v>5</v>"), ("C", "", "<v>1</v>")],
    ], shared)
    df = read_workbooks(spark, str(tmp_path))
    assert df.columns == ["customer_id", "total_charges", "tenure"]
    assert df.schema.simpleString() == "struct<customer_id:string,total_charges:string,tenure:int>"
    got = sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0], r[2]))
    assert got == [("0001-AB", "12.5", 1), ("0001-AB", " ", 3), ("0002-CD", None, 70)]


def test_header_names_that_collide_fail():
    assert safe_names(["a b", "c"]) == ["a_b", "c"]
    with pytest.raises(ValueError):
        safe_names(["a b", "a_b"])


def test_exports_with_spaces_in_their_header(spark, tmp_path):
    # made up: quotes, a line break and outer spaces inside texts, and an empty text beside a missing one
    (tmp_path / "a.csv").write_text('item id,Unit price\n" a ""b""\nc",1.5\n"",2.0\n,\n')
    (tmp_path / "b.csv").write_text('item id,Unit price\nx,3.5\n')
    got = load_csv_exports(spark, str(tmp_path), "spaced_export", f"{shared_root(spark)}/exports")
    assert dict(got.dtypes) == {"item_id": "string", "Unit_price": "double"}
    assert_same_rows(got, [(' a "b"\nc', 1.5), ("", 2.0), (None, None), ("x", 3.5)])
    again = load_csv_exports(spark, str(tmp_path), "spaced_export", f"{shared_root(spark)}/exports", "item_id string, Unit_price float")
    assert again.count() == 4 and spark.table("spaced_export").dtypes[1] == ("Unit_price", "float")


@pytest.mark.parametrize("header", ["item id,item_id", "item id,ITEM_ID", "a b,a b"])
def test_clashing_headers_write_nothing(spark, tmp_path, header):
    (tmp_path / "a.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(ValueError, match="collide"):
        load_csv_exports(spark, str(tmp_path), "clashing_export", f"{shared_root(spark)}/exports")
    assert not spark.catalog.tableExists("clashing_export")
