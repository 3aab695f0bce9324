"""Streamed tables that are merged while they grow, across restarts and failures."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from plover.sources.delivered import ONTIME_FIELDS
from plover.streaming import batches, follow

HEADER = ",".join(h for h, _, _ in ONTIME_FIELDS)


def deliver(landing, number, origin):
    """A made-up flight file of two flights and a damaged line; later files have later times."""
    line = f"200{number % 3},1,1,1,1,1,1,1,AA,1,N1,1,1,1,{number},6,{origin},LAX,100,1,1,0,NA,0,NA,NA,NA,NA,NA"
    path = os.path.join(landing, f"f{number:02}.csv")
    with open(path, "w") as fh:
        fh.write("\n".join([HEADER, line, line, "bad,line"]) + "\n")
    os.utime(path, (1_000_000 + number, 1_000_000 + number))


def test_streams_merge_batches_between_restarts(spark, tmp_path, monkeypatch):
    landing, out, ck = (str(tmp_path / p) for p in ("in", "out", "ck"))
    os.makedirs(landing)
    jobs = {"r": follow.follow_flight_records, "c": follow.follow_origin_counts, "d": follow.follow_delay_regression}

    def run(names="rcd"):
        for n in names:
            jobs[n](spark, landing, out + n, ck + n, max_files_per_trigger=1, merge_every=3).awaitTermination()

    delivered = []

    def check():
        records = follow.read_flight_records(spark, out + "r")
        assert sorted((os.path.basename(r.file_path), r.line_no) for r in records.collect()) == [(f"f{i:02}.csv", n) for i, _ in delivered for n in (2, 3)]
        assert follow.read_quarantine(spark, out + "r").count() == len(delivered)
        want = {}
        for i, origin in delivered:
            want[origin, 2000 + i % 3] = want.get((origin, 2000 + i % 3), 0) + 2
        assert {(r.origin, r.year): r.flights for r in follow.read_origin_counts(spark, out + "c").collect()} == want
        assert follow.read_delay_regression(spark, out + "d").first().n == 2 * len(delivered)

    with pytest.raises(FileNotFoundError):
        follow.read_flight_records(spark, out + "r")
    for wave in (2, 2, 3):
        for _ in range(wave):
            delivered.append((len(delivered), ["SFO", "JFK"][len(delivered) % 2]))
            deliver(landing, *delivered[-1])
        run()
        check()
    # Seven batches: two merged groups of three and one batch since; replaced rows need only the last merge.
    assert [len(x) for x in batches.BatchTables(out + "r").folders(spark)] == [2, 1]
    assert [len(x) for x in batches.BatchTables(out + "c", keep=lambda r: r).folders(spark)] == [1, 1]

    # The merge after the ninth batch fails; a restart repeats that batch and its merge.
    for _ in range(3):
        delivered.append((len(delivered), "SFO"))
        deliver(landing, *delivered[-1])
    add_note = batches.add_note

    def fail(spark, log, schema, *values):
        if log.endswith("merged_groups"):
            raise OSError("no space left")
        add_note(spark, log, schema, *values)

    monkeypatch.setattr(batches, "add_note", fail)
    for name in jobs:
        with pytest.raises(StreamingQueryException):
            run(name)
    monkeypatch.setattr(batches, "add_note", add_note)
    run()
    check()
    assert [len(x) for x in batches.BatchTables(out + "r").folders(spark)] == [3, 1]


def test_repeated_batches_count_once(spark, tmp_path):
    tables = batches.BatchTables(str(tmp_path / "t"), merge_every=2)
    assert tables.read(spark, "rows") is None
    for batch in (0, 0, 1, 1, 2, 3, 3, 4):
        tables.add(spark, batch, {"rows": spark.range(batch * 10, batch * 10 + 3)})
    assert sorted(r.id for r in tables.read(spark, "rows").collect()) == [b * 10 + i for b in range(5) for i in range(3)]
    before = tables.read(spark, "rows", before=3)
    assert before.agg(F.max("batch_id")).first()[0] == 2 and before.count() == 9
