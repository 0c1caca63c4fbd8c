from __future__ import annotations

import os
import tempfile

from orderlens.streaming.batch_store import BatchStore


def test_replayed_batch_is_read_once_and_unfinished_attempts_are_ignored(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = BatchStore(spark, root)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "n long, s string")
    store.write("out", first, 0)
    store.write("out", first, 0)  # the same micro-batch written again after a replay
    store.write("out", spark.createDataFrame([(3, "c")], "n long, s string"), 1)
    # An attempt that never finished: files present but no commit marker.
    broken = os.path.join(root, "out", "batch_id=2", "attempt=zzz")
    spark.createDataFrame([(9, "x")], "n long, s string").write.parquet(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))

    rows = sorted(tuple(r) for r in store.read("out", "n long, s string").collect())
    assert rows == [(1, "a"), (2, "b"), (3, "c")]
    assert sorted(tuple(r) for r in store.read("out", "n long, s string", before=1).collect()) == [(1, "a"), (2, "b")]
    assert [tuple(r) for r in store.latest("out", "n long, s string").collect()] == [(3, "c")]
    assert store.read("missing", "n long").count() == 0
