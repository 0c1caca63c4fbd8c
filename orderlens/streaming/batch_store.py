"""Append-only, replay-safe storage of what each micro-batch of a streaming job produces.

A streaming query re-runs a micro-batch after a failure if the batch was not
committed, so a sink written from ``foreachBatch`` must tolerate a batch
written twice. Each batch writes into its own attempt folder,
``<root>/<name>/batch_id=<n>/attempt=<uuid>``; an attempt counts once Spark
has committed it (its ``_SUCCESS`` marker exists), and readers take exactly
one committed attempt per batch. Nothing is ever deleted, so a replay cannot
destroy good output, and readers never see a half-written attempt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class BatchStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        path = f"{self.root}/{name}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)

    def committed(self, name: str) -> dict[int, str]:
        """Batch id to the path of its chosen committed attempt."""
        base, fs = self._fs(f"{self.root}/{name}")
        if not fs.exists(base):
            return {}
        chosen: dict[int, str] = {}
        for batch in fs.listStatus(base):
            batch_name = batch.getPath().getName()
            if not batch.isDirectory() or not batch_name.startswith("batch_id="):
                continue
            attempts = sorted(
                a.getPath().toString() for a in fs.listStatus(batch.getPath())
                if a.isDirectory() and a.getPath().getName().startswith("attempt=")
                and fs.exists(self._fs(a.getPath().toString() + "/_SUCCESS")[0])
            )
            if attempts:
                chosen[int(batch_name.split("=", 1)[1])] = attempts[0]
        return chosen

    def read(self, name: str, schema: str, before: int | None = None,
             only: int | None = None) -> DataFrame:
        """Rows of all committed batches (or of batches before ``before``, or of batch ``only``)."""
        paths = [
            p for b, p in sorted(self.committed(name).items())
            if (before is None or b < before) and (only is None or b == only)
        ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def latest(self, name: str, schema: str) -> DataFrame:
        """Rows of the newest committed batch: the current snapshot of a complete-mode query."""
        batches = self.committed(name)
        if not batches:
            return self.spark.createDataFrame([], schema)
        return self.read(name, schema, only=max(batches))

    def latest_before(self, name: str, schema: str, batch_id: int) -> DataFrame:
        """Rows of the newest committed batch before ``batch_id``: the state a batch starts from."""
        earlier = [b for b in self.committed(name) if b < batch_id]
        if not earlier:
            return self.spark.createDataFrame([], schema)
        return self.read(name, schema, only=max(earlier))

    def last_batch(self, name: str) -> int | None:
        batches = self.committed(name)
        return max(batches) if batches else None
