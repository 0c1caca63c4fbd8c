from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import tables_dir
from orderlens.sources import csv_exports
from orderlens.plans import jobs
from orderlens.sources import extracts


def _rows(folder):
    return duckdb.sql(
        f"SELECT file_id, line_no, text FROM '{tables_dir(folder)}/extract_lines.parquet'"
    ).fetchall()


def _key(r):
    return r[0], r[1]


def test_small_made_up_file(spark):
    # Made-up export lines for the test: reordered header, quoted commas and quotes,
    # a carriage return, a junk line, a short line, a blank line and a file without Profit.
    header = ",".join(reversed(extracts.SOURCE_COLUMNS)) + ",Notes\r"
    values = {c: "" for c in extracts.SOURCE_COLUMNS}
    values.update({"Row ID": "9", "Order ID": "SO-9", "Order Date": "2/30/2016", "Ship Date": "2016-03-01",
                   "Customer Name": '" Ada, Jr."', "Product Name": '"Desk 5"" x 7"", oak"',
                   "Sales": "N/A", "Quantity": "3", "Discount": ".5", "Profit": "-2"})
    data = ",".join(values[c] for c in reversed(extracts.SOURCE_COLUMNS)) + ",note\r"
    rows = [(1, 1, header), (1, 2, data), (1, 3, "#### export interrupted, resuming ####"),
            (1, 4, "a,b"), (1, 5, ""), (1, 6, "\r"),
            (2, 1, ",".join(c for c in extracts.SOURCE_COLUMNS if c != "Profit")), (2, 2, "x")]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, text string")
    typed, bad = extracts.parse_extract_lines(lines)
    got = typed.collect()
    assert len(got) == 1
    r = got[0]
    assert (r["row_id"], r["order_id"], r["order_date"], str(r["ship_date"])) == (9, "SO-9", None, "2016-03-01")
    assert r["customer_name"] == " Ada, Jr." and r["product_name"] == 'Desk 5" x 7", oak'
    assert (r["sales"], r["quantity"], r["discount"], r["profit"], r["segment"]) == (None, 3, 0.5, -2.0, None)
    assert sorted((b[0], b[1]) for b in bad.collect()) == [(1, 3), (1, 4), (2, 2)]


@pytest.mark.parametrize("line, fields", [
    (",a", ["", "a"]), (",,a", ["", "", "a"]), (",", ["", ""]), ("a", ["a"]), ("a,", ["a", ""]),
    ('"x, y",b', ['"x, y"', "b"]), ('"",b', ['""', "b"]),
])
def test_fields_at_the_edges_of_a_line(spark, line, fields):
    row = spark.createDataFrame([(line,)], "text string").select(extracts.split_fields(F.col("text"))).first()
    assert row[0] == fields


def test_newest_version_of_each_order_line(spark):
    row = lambda file_id, line_no, row_id, city: tuple(
        {"file_id": file_id, "line_no": line_no, "row_id": row_id, "city": city}.get(c) for c in extracts.TYPED_COLUMNS)
    typed = spark.createDataFrame(
        [row(1, 9, 7, "old"), row(2, 2, 7, "older"), row(2, 3, 7, None), row(1, 2, None, "x"), row(1, 3, None, "x")],
        extracts.load_order_extracts(spark.createDataFrame([], "file_id long, line_no long, text string")).schema)
    got = extracts.current_order_lines(typed)
    assert got.columns == extracts.TYPED_COLUMNS
    assert sorted((r.file_id, r.line_no, r.city) for r in got.collect()) == [(1, 2, "x"), (1, 3, "x"), (2, 3, None)]


def test_whole_csv_files(spark, tmp_path):
    # Made-up files for the test: a line break in a quoted field, Latin-1 letters, a short and an empty line.
    header = ",".join(extracts.SOURCE_COLUMNS)
    row = "5,SO-5" + "," * 15 + '"Tisch,\nnaß ""A"""' + ",1e2,3,0.5,-2"
    for number, text in [(1, f"{header}\r\n{row}\r\n\r\nx,y\r\n"), (2, "Flag,Day,Size,Odd\nTRUE,2016-02-29,1e2,\nfalse,,7, 5,6\n"), (3, "Only\n")]:
        folder = tmp_path / "files" / f"file_id={number}"
        folder.mkdir(parents=True)
        (folder / "export.csv").write_bytes(text.encode("latin-1"))
    files = str(tmp_path / "files")
    got = jobs.load_csv_exports(spark, files, str(tmp_path / "out")).collect()
    assert [(r.file_id, r.row_id, r.product_name, r.sales, r.quantity) for r in got] == [(1, 5, 'Tisch,\nnaß "A"', None, 3)]
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantined=true")).select("file_id", "text").collect()
    assert sorted((r.file_id, r.text.strip()) for r in bad) == [(1, "x,y"), (2, "TRUE,2016-02-29,1e2,"), (2, "false,,7, 5,6")]
    types = jobs.csv_export_types(spark, files).where("file_id > 1").orderBy("file_id", "position").collect()
    assert [tuple(r)[2:] for r in types] == [
        ("Flag", 2, "boolean"), ("Day", 1, "date"), ("Size", 2, "double"), ("Odd", 1, "string"), ("Only", 0, "string")]


def test_files_that_start_with_an_empty_line(spark, tmp_path):
    """The header is the first record with content, whatever ends the lines."""
    for file_id, end in ((1, "\r\n"), (2, "\n")):
        folder = tmp_path / f"file_id={file_id}"
        folder.mkdir()
        (folder / "export.csv").write_bytes(end.join(["", "", "Row ID,Sales", "", "7,1.5", "8,2", ""]).encode())
    rows = csv_exports.read_files(spark, str(tmp_path)).collect()
    assert {r.file_id: [record.strip() for record in r.records] for r in rows} == dict.fromkeys((1, 2), ["Row ID,Sales", "7,1.5", "8,2"])


def test_column_types_of_a_large_file(spark, tmp_path):
    """Memory grows with a file's size, not with its size times its records."""
    folder = tmp_path / "file_id=1"
    folder.mkdir()
    (folder / "export.csv").write_text("Size,Note\n" + "".join(f"{n},{'x' * 1000}\n" for n in range(8000)))
    types = jobs.csv_export_types(spark, str(tmp_path)).orderBy("position").collect()
    assert [tuple(r) for r in types] == [(1, 1, "Size", 8000, "bigint"), (1, 2, "Note", 8000, "string")]
