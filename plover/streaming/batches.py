"""Tables that a stream writes batch by batch, merged as they grow.

A stream leaves many small folders, one for each batch. Every ``merge_every``
batches they are merged into one folder of well-filled files, and a note says
so. Readers open the merged folders and the few batches since, however long the stream
has run.

Nothing is overwritten or deleted. A batch that is repeated after a failure writes a
new folder; readers take one noted attempt of each batch, so no row counts twice.
Merging is the last step of a group's last batch. If it fails, that batch is repeated,
and the merge with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.sources.notes import add_note, read_notes

NOTE = "number bigint, folder string"


def _one_of_each(notes: list) -> dict[int, str]:
    """The folder of each batch or group; of several attempts, the one whose name is first."""
    return {n["number"]: n["folder"] for n in sorted(notes, key=lambda n: n["folder"], reverse=True)}


@dataclass(frozen=True)
class BatchTables:
    """The tables in ``folder``, whose writers must all use the same ``merge_every``.

    With ``keep``, a merge also takes in the one before it and keeps what
    ``keep`` returns, for tables where later batches replace earlier rows. Every row has its ``batch_id``.
    """

    folder: str
    merge_every: int = 100
    keep: Callable[[DataFrame], DataFrame] | None = None

    def add(self, spark: SparkSession, batch_id: int, tables: Mapping[str, DataFrame]) -> None:
        """Write the tables of a batch; the last batch of a group also merges the group."""
        group = batch_id // self.merge_every
        name = f"batches/{group}/{batch_id}-{uuid.uuid4().hex}"
        for table, rows in tables.items():
            rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.parquet(f"{self.folder}/{name}/{table}")
        add_note(spark, f"{self.folder}/written/{group}", NOTE, batch_id, name)
        if (batch_id + 1) % self.merge_every == 0:
            merged = f"merged/{group}-{uuid.uuid4().hex}"
            for table in tables:
                self._read(spark, table, group).write.parquet(f"{self.folder}/{merged}/{table}")
            add_note(spark, f"{self.folder}/merged_groups", NOTE, group, merged)

    def folders(self, spark: SparkSession, group: int | None = None) -> tuple[list[str], list[str]]:
        """Merged folders, and those of the batches since; with ``group``, as they were before that group was merged."""
        merged = _one_of_each(read_notes(spark, f"{self.folder}/merged_groups", NOTE))
        group = max(merged, default=-1) + 1 if group is None else group
        since = _one_of_each(read_notes(spark, f"{self.folder}/written/{group}", NOTE))
        earlier = [merged[g] for g in sorted(merged) if g < group]
        return earlier[-1:] if self.keep else earlier, [since[b] for b in sorted(since)]

    def _read(self, spark: SparkSession, table: str, group: int) -> DataFrame:
        """What the merge of a group holds."""
        earlier, since = self.folders(spark, group)
        rows = spark.read.parquet(*[f"{self.folder}/{f}/{table}" for f in (earlier if self.keep else []) + since])
        return self.keep(rows) if self.keep else rows

    def read(self, spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
        """The rows of all batches, or of those before batch ``before``; None if there is no batch."""
        earlier, since = self.folders(spark, None if before is None else before // self.merge_every)
        folders = [f"{self.folder}/{f}/{table}" for f in earlier + since]
        if not folders:
            return None
        rows = spark.read.parquet(*folders)
        rows = rows if before is None else rows.where(F.col("batch_id") < before)
        return self.keep(rows) if self.keep else rows
