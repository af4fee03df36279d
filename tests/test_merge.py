"""The incremental merge keeps rows whatever their load time and whatever became of its own state."""

import datetime as dt
import shutil

from roadpulse.plans import loads
from roadpulse.schemas import READINGS


def readings(spark, rows):
    """``rows`` of (reading_id, minute observed, hours until loaded) on one segment."""
    full = []
    for reading_id, minute, hour in rows:
        row = dict.fromkeys(READINGS.fieldNames())
        row.update(reading_id=reading_id, segment="S 1", observed_text=f"3/1/2024 10{minute:02d}00 AM", speed_pct=60.0,
                   loaded_at=dt.datetime(2024, 3, 2) + dt.timedelta(hours=hour))
        full.append(tuple(row.values()))
    return spark.createDataFrame(full, READINGS)


def test_rows_with_an_equal_or_older_load_time_still_merge(spark, tmp_path):
    root = str(tmp_path)
    seen = [(1, 0, 5), (2, 5, 6)]
    for later in ([], [(3, 10, 6)], [(4, 15, 1)], [(5, 0, 7)]):
        seen += later
        source = readings(spark, seen)
        loads.merge_new_loads(source, root)
        assert loads.pending_loads(source, loads.merged_loads(spark, root))[0].isEmpty()
    assert {r.reading_id for r in loads.read_curated(spark, root).collect()} == {5, 2, 3, 4}


def test_a_merge_reads_new_loads_and_the_days_with_late_rows(spark, tmp_path):
    root = str(tmp_path)
    seen = [(1, 0, 5), (2, 5, 30), (3, 10, 60)]
    loads.merge_new_loads(readings(spark, seen), root)
    assert loads.merged_loads(spark, root).agg({"last_loaded_at": "max"}).first()[0] == dt.datetime(2024, 3, 4, 12)

    def pending(rows):
        return {r.reading_id for r in loads.pending_loads(readings(spark, rows), loads.merged_loads(spark, root))[0].collect()}

    assert pending([*seen, (4, 15, 61), (5, 20, 90)]) == {4, 5}
    assert pending([*seen, (6, 25, 31), (7, 30, 90)]) == {2, 6, 7}


def test_merging_the_same_rows_twice_changes_nothing(spark, tmp_path):
    root = str(tmp_path)
    rows = readings(spark, [(1, 0, 5), (2, 0, 5), (3, 5, 4)])
    tables = []
    for _ in range(2):
        loads.upsert_readings(rows, root)
        tables.append(sorted(loads.read_curated(spark, root).collect()))
    assert tables[0] == tables[1]
    assert [r.reading_id for r in tables[0]] == [2, 3]


def test_a_lost_state_keeps_the_table(spark, tmp_path):
    root = str(tmp_path)
    loads.merge_new_loads(readings(spark, [(1, 0, 5)]), root)
    shutil.rmtree(f"{root}/_state")
    loads.merge_new_loads(readings(spark, [(2, 5, 6)]), root)
    assert {r.reading_id for r in loads.read_curated(spark, root).collect()} == {1, 2}
