from __future__ import annotations

import os
import tempfile
from orderlens.sources import extracts
from orderlens.streaming import jobs as streaming
from orderlens.streaming.batch_store import BatchStore


def _land(spark, rows, schema, folder, name, stamp):
    """Write one arriving file and give it an arrival time, so files arrive in order."""
    tmp = tempfile.mkdtemp(prefix="landing-part-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    target = os.path.join(folder, f"{name}.parquet")
    os.replace(os.path.join(tmp, part), target)
    os.utime(target, (stamp, stamp))


def _line(row_id, order_id, date, customer, sales, profit):
    return (row_id, order_id, date, date, "Standard Class", "C", customer, "Consumer",
            "United States", "X", "Y", "00001", "West", "P", "Furniture", "Tables", "Desk",
            sales, 1, 0.0, profit)


# Made-up order lines for the test; the last file holds a late line for an old month,
# a repeated line, a NaN sale and a customer seen before.
FILES = [
    [_line(1, "O1", "1/5/2015", "Ada", 10.005, 1.0), _line(2, "O1", "1/6/2015", "Ben", 20.0, -2.0)],
    [_line(3, "O2", "2/1/2015", "Ada", 5.5, 0.5), _line(4, None, "bad", None, 1.0, None)],
    [_line(5, "O3", "1/20/2015", "Cy ", 7.0, 1.0), _line(5, "O3", "1/20/2015", "Cy ", 7.0, 1.0),
     _line(6, "O1", "3/3/2015", "Ada", float("nan"), 2.0)],
]


def test_extract_streams_match_batch_parse(spark):
    header = ",".join(extracts.SOURCE_COLUMNS)

    def data(row_id, date, sales):
        return (f"{row_id},SO-{row_id},{date},{date},Same Day,C1,Ada,Consumer,United States,X,Y,"
                f"00001,West,P1,Furniture,Tables,\"Desk, oak\",{sales},1,0.1,1.5")

    # Made-up export files for the test: the second file holds a line two months old
    # (late) and a junk line; the third is split across two arriving files.
    files = [
        [(1, 1, header), (1, 2, data(1, "3/10/2015", "10.5")), (1, 3, data(2, "3/20/2015", "2"))],
        [(2, 1, header + "\r"), (2, 2, data(3, "4/2/2015", "4") + "\r"),
         (2, 3, data(4, "1/15/2015", "100")), (2, 4, "#### export interrupted ####")],
        [(3, 1, header), (3, 2, data(5, "5/1/2015", "1"))],
        [(3, 3, data(6, "2015-02-27", "N/A")), (3, 4, "")],
    ]
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    schema = "file_id long, line_no long, text string"
    for i, rows in enumerate(files[:2]):
        _land(spark, rows, schema, landing, f"export-{i}", 2_000_000 + i)
    streaming.update_extract_ingest(spark, landing, state)
    streaming.update_watermarked_monthly_sales(spark, landing, state)
    for i, rows in enumerate(files[2:], start=2):
        _land(spark, rows, schema, landing, f"export-{i}", 2_000_000 + i)
    streaming.update_extract_ingest(spark, landing, state)
    streaming.update_watermarked_monthly_sales(spark, landing, state)

    all_lines = spark.createDataFrame([r for f in files for r in f], schema)
    want = sorted(tuple(r) for r in extracts.load_order_extracts(all_lines).collect())
    got = sorted(tuple(r) for r in streaming.current_ingested_lines(spark, state).collect())
    assert got == want and len(got) == 6
    bad = sorted(tuple(r) for r in streaming.current_quarantine(spark, state).collect())
    assert [(b[0], b[1]) for b in bad] == [(2, 4)]
    # Each header is kept once, also that of the file split across arrivals.
    kept = BatchStore(spark, state).read("ingest_headers", schema)
    assert sorted((h.file_id, h.line_no) for h in kept.collect()) == [(1, 1), (2, 1), (3, 1)]

    monthly = {r["year_month"]: tuple(r)[1:] for r in
               streaming.current_watermarked_monthly_sales(spark, state).collect()}
    # File 2's watermark is 3/20 - 31 days = 2/17: the 1/15 line is late. File 3's watermark
    # is 4/2 - 31 days = 3/2: the 2/27 line is late.
    assert monthly == {
        "2015-03": (12.5, 2, 0),
        "2015-04": (4.0, 1, 0),
        "2015-01": (0.0, 0, 1),
        "2015-05": (1.0, 1, 0),
        "2015-02": (0.0, 0, 1),
    }
