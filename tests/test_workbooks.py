"""Tests for reading and writing XLSX workbooks, including files saved by spreadsheet applications."""

from io import BytesIO
from xml.etree import ElementTree
from zipfile import ZipFile

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, substring_index

from martwright.sources import xlsx
from martwright.sources.workbooks import read_workbooks, write_workbooks
from tests.awkward import TEXTS
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Mimics a workbook saved by a spreadsheet application: shared strings, rich text, formulas, and omitted blank cells and rows.
EXTERNAL_WORKBOOK_PARTS = {
    "xl/workbook.xml": f"""<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>
        <sheet name="notes" sheetId="1" r:id="rId1"/><sheet name="hard" sheetId="2" r:id="rId7"/>
        </sheets></workbook>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships
        xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
        <Relationship Id="rId7" Type="{RELATIONSHIPS_NAMESPACE}/worksheet" Target="/xl/worksheets/sheet9.xml"/>
        <Relationship Id="rId8" Type="{RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="sharedStrings.xml"/></Relationships>""",
    "xl/sharedStrings.xml": f"""<sst {MAIN_XMLNS}><si><t>Code</t></si><si><t>017</t></si>
        <si><r><t>От</t></r><r><rPr><b/></rPr><t>р</t></r><rPh><t>hint</t></rPh></si></sst>""",
    "xl/worksheets/sheet9.xml": f"""<worksheet {MAIN_XMLNS}><dimension ref="A1:D5"/><sheetData>
        <row r="1"><c r="A1" t="s"><v>0</v></c></row>
        <row r="2"><c r="A2"><v>1.2E2</v></c><c r="B2" t="s"><v>1</v></c><c r="C2"><v>5.5999999999999996</v></c></row>
        <row r="4"><c r="A4" s="1"/><c r="C4" t="s"><v>2</v></c><c r="AB4"><v>9</v></c></row>
        <row><c><v>9007199254740993</v></c><c t="str"><f>A1</f><v>Code</v></c><c t="b"><v>1</v></c></row>
        </sheetData><pageMargins left="1"/></worksheet>""",
}


def test_reads_cells_from_external_workbook():
    buffer = BytesIO()
    with ZipFile(buffer, "w") as zip_file:
        for name, content in EXTERNAL_WORKBOOK_PARTS.items():
            zip_file.writestr(name, content)
    assert list(xlsx.read_sheet(buffer, "hard", 3)) == [
        ["Code", None, None],
        ["120", "017", "5.6"],
        [None, None, None],
        [None, None, "Отр"],
        ["9007199254740993", "Code", "TRUE"],
    ]
    assert list(xlsx.read_sheet(buffer, "Hard", 3)) == []


def test_written_workbook_round_trips_and_declares_all_parts():
    texts = [*TEXTS, "_x005F_", "_x0041\x01", "a\r\nb"] * 100
    batch = pa.record_batch({f"column{index}": texts for index in range(28)})
    buffer = BytesIO()
    xlsx.write_workbook(buffer, [("R&D", [batch, batch]), ("empty", [])])

    assert list(xlsx.read_sheet(buffer, "R&D", 28)) == [
        [text or None] * 28 for text in texts * 2
    ]
    assert list(xlsx.read_sheet(buffer, "empty", 1)) == []
    with ZipFile(buffer) as zip_file:
        parts = {
            name: ElementTree.fromstring(zip_file.read(name))
            for name in zip_file.namelist()
        }
    declared_parts = {
        entry.get("PartName")[1:]
        for entry in parts.pop("[Content_Types].xml").findall("{*}Override")
    }
    assert declared_parts == {name for name in parts if not name.endswith(".rels")}


def test_rows_round_trip_by_workbook_and_sheet(spark, table, tmp_path):
    output_dir = str(tmp_path / "with space")
    rows = [
        (name, "hard", 2**62 + index, text)
        for name in ("a.xlsx", "b.xlsx")
        for index, text in enumerate(TEXTS)
    ]
    rows += [("a.xlsx", "hard", None, None)] * 2 + [
        ("a.xlsx", "draft", 1, "x"),
        ("c.xlsx", "draft", 1, "x"),
    ]
    input_df = table(rows, "workbook string, sheet string, id bigint, text string")
    write_workbooks(input_df, output_dir, {"id": "Id", "text": "Text"})

    result_df = read_workbooks(spark, output_dir, "hard", ["id", "text"]).select(
        "workbook", col("id").cast("bigint"), "text"
    )
    expected = [
        (name, row_id, text or None)
        for name, sheet, row_id, text in rows
        if sheet == "hard"
    ]
    assert collect_sorted_rows(result_df) == sort_rows(expected)
    with pytest.raises(FileExistsError):
        write_workbooks(table([], "workbook string, sheet string"), output_dir, {})


def test_workbook_exceeding_max_rows_is_split_into_volumes(spark, tmp_path):
    input_df = spark.range(25).withColumns(
        {"workbook": lit("big.xlsx"), "sheet": lit("rows")}
    )
    write_workbooks(input_df, str(tmp_path / "out"), {"id": "Id"})
    result_df = read_workbooks(spark, str(tmp_path / "out"), "rows", ["id"])
    counts_df = result_df.groupBy(substring_index("workbook_path", "/out/", -1)).count()
    assert collect_sorted_rows(counts_df) == [("big.xlsx", 25)]

    write_workbooks(input_df, str(tmp_path / "cut"), {"id": "Id"}, max_rows=10)
    result_df = read_workbooks(spark, str(tmp_path / "cut"), "rows", ["id"])
    counts_df = result_df.groupBy(substring_index("workbook_path", "/cut/", -1)).count()
    assert collect_sorted_rows(counts_df) == [
        ("big.xlsx", 10),
        ("volume-2/big.xlsx", 10),
        ("volume-3/big.xlsx", 5),
    ]
    assert collect_sorted_rows(result_df.select(col("id").cast("int"))) == list(
        zip(range(25))
    )


def test_task_failure_mid_write_leaves_no_partial_or_duplicate_workbook(
    spark, tmp_path, monkeypatch
):
    original_write_workbook = xlsx.write_workbook

    def fail_on_first_attempt(stream, sheets):
        if TaskContext.get().attemptNumber() == 0:
            stream.write(b"PK")
            raise RuntimeError("executor lost")
        original_write_workbook(stream, sheets)

    monkeypatch.setattr(xlsx, "write_workbook", fail_on_first_attempt)
    input_df = spark.range(6).selectExpr(
        "id", "concat(id % 2, '.xlsx') AS workbook", "'rows' AS sheet"
    )
    assert write_workbooks(input_df, str(tmp_path / "out"), {"id": "Id"}).count() == 2
    assert list((tmp_path / "out").glob(".*.pending"))
    assert collect_sorted_rows(
        read_workbooks(spark, str(tmp_path / "out"), "rows", ["id"]).select("id")
    ) == list(zip("012345"))


def test_prevents_path_traversal_via_workbook_name(table, tmp_path):
    input_df = table(
        [("../outside.xlsx", "rows", 1)], "workbook string, sheet string, id int"
    )
    ((_, file_name, _),) = collect_sorted_rows(
        write_workbooks(input_df, str(tmp_path / "out"), {"id": "Id"})
    )
    assert list(tmp_path.rglob("*.xlsx")) == [tmp_path / "out" / file_name]


def test_skips_lock_files_and_names_corrupt_workbook_in_error(spark, tmp_path):
    # Both files contain dummy bytes; neither is a valid workbook.
    (tmp_path / "~$open.xlsx").write_bytes(b"lock")
    assert read_workbooks(spark, str(tmp_path), "hard", ["id"]).count() == 0
    (tmp_path / "torn.xlsx").write_bytes(b"PK")
    with pytest.raises(Exception, match=r"Cannot read the workbook .*torn\.xlsx"):
        read_workbooks(spark, str(tmp_path), "hard", ["id"]).count()


def test_reads_unusual_file_names_and_shuffles_only_paths(spark, tmp_path):
    file_names = ["a.xlsx", "B.XLSX", "_c.xlsx", "~d.xlsx", ".e.xlsx", "f [50%].Xlsx"]
    for name in file_names:
        with open(tmp_path / name, "wb") as file:
            xlsx.write_workbook(
                file, [("hard", [pa.record_batch({"text": ["heading", name]})])]
            )
    result_df = read_workbooks(spark, str(tmp_path), "hard", ["text"])
    assert collect_sorted_rows(result_df.select("workbook", "text")) == sort_rows(
        zip(file_names, file_names)
    )
    assert "content" not in get_physical_plan(result_df)
