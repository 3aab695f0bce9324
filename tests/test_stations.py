"""Fixed-width station lines: which are read, and what each day gives."""

from __future__ import annotations

import datetime

from plover.plans import stations


def station_line(year="2023", month="02", days=None, station="US1FLSL0019", element="PRCP"):
    """A made-up line; ``days`` maps a day to its eight characters."""
    return station + year + month + element + "".join((days or {}).get(d, "-9999   ") for d in range(1, 32))


def test_days_flags_and_damage(spark):
    good = station_line(days={1: "   12  S", 2: "  -34T\tN", 28: "00007   ", 30: "   99  S"})
    early = station_line(year="0001", month="12", days={31: "    0XYZ"})
    bad = [
        good + "\r", good[:-1], good.replace("PRCP", "PRÇP"), station_line(year="0000"), station_line(month="13"),
        station_line(days={3: "1 2     "}), station_line(days={3: "    -   "}), station_line(days={3: "12      "}), "", None,
    ]
    rows = spark.createDataFrame([("f", t) for t in [good, good, early, *bad]], "file_path string, line string")
    found = sorted(tuple(r)[1:] for r in stations.observations(rows).collect())
    day = datetime.date
    once = [
        (day(2023, 2, 1), "PRCP", 12, None, None, "S"), (day(2023, 2, 2), "PRCP", -34, "T", "\t", "N"),
        (day(2023, 2, 28), "PRCP", 7, None, None, None),
    ]
    assert found == [(day(1, 12, 31), "PRCP", 0, "X", "Y", "Z"), *[r for r in once for _ in range(2)]]
    assert sorted(str(r.line) for r in stations.damaged_lines(rows).collect()) == sorted(map(str, bad))
