"""Tables of current values that micro-batches keep up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class StateTable:
    """The newest row of each key.

    A batch writes only the rows it changed, to a folder of its own.  After every
    ``merge_every`` batches the whole table is written too, so a reader needs that and the
    few changes since.  A folder counts once Spark has committed it: whenever a job stops,
    the table can be read as of its last finished batch, and a repeated batch replaces
    its own changes.  Folders older than the whole table before the last are deleted if
    this object wrote them.

    Without ``keys`` the table is one row."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], merge_every: int = 16):
        self.spark, self.path, self.keys, self.merge_every = spark, path, keys, merge_every
        self.written: list[tuple[int, str]] = []

    def _finished(self, kind: str) -> dict[int, str]:
        marks = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}/batch=*/_SUCCESS")
        found = marks.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(marks) or []
        folders = [f.getPath().getParent() for f in found]
        return {int(p.getName().removeprefix("batch=")): p.toString() for p in folders}

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in (*self.keys, "batch")]
        return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("_v")).where("_v is not null").select(
            *self.keys, "_v.*")

    def rows(self, before: int = 1 << 62, of: DataFrame | None = None, merged_before: int = 1 << 62) -> DataFrame | None:
        """The table as it was before batch ``before``, or None if nothing was written by
        then; with ``of``, a table of keys, only their rows.  Whole tables written by
        ``merged_before`` or later are not used."""
        whole = {n: p for n, p in self._finished("whole").items() if n < min(before, merged_before)}
        since = max(whole, default=-1)
        parts = [("changes", p) for n, p in sorted(self._finished("changes").items()) if since < n < before]
        parts += [("whole", whole[since])] if whole else []
        if not parts:
            return None
        read = [self.spark.read.option("basePath", f"{self.path}/{kind}").parquet(*paths)
                for kind in ("whole", "changes") if (paths := [p for k, p in parts if k == kind])]
        rows = read[0] if len(read) == 1 else read[0].unionByName(read[1])
        if of is not None:  # as structs, null keys are equal
            key = F.struct(*self.keys).alias("_key")
            rows = rows.select("*", key).join(of.select(key).distinct(), "_key", "left_semi").drop("_key")
        return self._newest(rows)

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Set the rows that batch ``batch_id`` changed."""
        self._write(changes, "changes", batch_id)
        if batch_id % self.merge_every == self.merge_every - 1:
            earlier = max((n for n in self._finished("whole") if n < batch_id), default=-1)
            self._write(self.rows(batch_id + 1, merged_before=batch_id), "whole", batch_id)
            for n, path in self.written:
                if n < earlier:
                    old = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                    old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
            self.written = [w for w in self.written if w[0] >= earlier]

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        path = f"{self.path}/{kind}/batch={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        self.written.append((batch_id, path))
