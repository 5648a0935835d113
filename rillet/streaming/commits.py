"""Exactly-once micro-batch output for `foreachBatch`.

`foreachBatch` may run a batch again after a failure. Each batch therefore
writes into its own folder (`batch=<id>`), overwriting any earlier attempt,
and then publishes a small commit file by atomic rename. A batch that
already has a commit is skipped on replay; readers read committed batch
folders only. The commit also carries values that must continue from one
batch to the next, such as the next sequence number.

A query with a new checkpoint counts its batches from zero again and may read
messages again. Commits therefore have numbers of their own: they hold the id of
the query that wrote them, and a query that the log does not end with goes on
after the last one. `unseen` leaves out what earlier queries have committed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rillet.sources import files


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.origin: dict = {"query": None, "first": 0}
        self._ids: list[int] = []

    @property
    def commit_dir(self) -> str:
        return f"{self.root}/_commits"

    def batch_dir(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch={batch_id:012d}"

    def new_folder(self, name: str, batch_id: int) -> str:
        """A folder, relative to the root, for one attempt at a batch. Its
        commit names it, so files of failed attempts are never read."""
        return f"{name}/{batch_id:012d}-{uuid.uuid4().hex[:12]}"

    def commit_path(self, batch_id: int) -> str:
        return f"{self.commit_dir}/{batch_id:012d}.json"

    def committed_ids(self) -> list[int]:
        """Ids of committed batches, from the commit file names alone. The
        folder is listed once; afterwards only the next commits are looked for, so
        that a batch costs the same however many came before."""
        if not self._ids:
            names = files.list_names(self.spark, self.commit_dir)
            self._ids = sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())
        while self._ids and files.exists(self.spark, self.commit_path(self._ids[-1] + 1)):
            self._ids.append(self._ids[-1] + 1)
        return list(self._ids)

    def commits(self) -> list[dict]:
        return [files.read_json(self.spark, self.commit_path(i)) for i in self.committed_ids()]

    def get(self, batch_id: int) -> dict | None:
        p = self.commit_path(batch_id)
        return files.read_json(self.spark, p) if files.exists(self.spark, p) else None

    def place(self, batch_id: int, batch: DataFrame) -> int | None:
        """The number under which the running query's micro-batch is to be
        committed, or None if it is already. Then it is read to its end without
        effect, as stateful operators before the sink only keep their state for
        batches that were read."""
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        ids = self.committed_ids()
        last = self.get(ids[-1]) if ids else None
        same = last is not None and last.get("query") == query
        self.origin = {"query": query, "first": last["first"] if same else ids[-1] + 1 if ids else 0}
        number = self.origin["first"] + batch_id
        if same and number <= ids[-1]:
            batch.write.format("noop").mode("overwrite").save()
            return None
        return number

    def unseen(self, batch: DataFrame, *names: str) -> DataFrame:
        """Messages that no earlier query has committed to the outputs `names`."""
        for name in names if self.origin["first"] else ():
            earlier = self.read(name, schema="part_id INT, msg_offset LONG", before=self.origin["first"], parted=True)
            batch = batch.join(earlier, ["part_id", "msg_offset"], "left_anti")
        return batch

    def last_before(self, batch_id: int) -> dict | None:
        """The newest commit of an earlier batch (one file read)."""
        earlier = [i for i in self.committed_ids() if i < batch_id]
        return files.read_json(self.spark, self.commit_path(earlier[-1])) if earlier else None

    def publish(self, batch_id: int, payload: dict) -> bool:
        files.mkdirs(self.spark, self.commit_dir)
        return files.publish_json(self.spark, self.commit_path(batch_id), {"batch_id": batch_id, **self.origin, **payload})

    def read(
        self, name: str, fmt: str = "parquet", schema=None, after: int = -1, before: int = 1 << 62, parted: bool = False
    ) -> DataFrame:
        """Rows of output `name` of the committed batches between `after` and
        `before`. An output with partition folders of its own needs `parted`,
        which also adds the column `batch`."""
        paths = [self.batch_dir(name, i) for i in self.committed_ids() if after < i < before]
        paths = [p for p in paths if files.exists(self.spark, p)]
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if not paths:
            if schema is None:
                raise ValueError(f"no committed batches of {name} under {self.root}")
            return self.spark.createDataFrame([], schema)
        if parted:
            reader = reader.option("basePath", f"{self.root}/{name}")
        return reader.format(fmt).load(paths)
