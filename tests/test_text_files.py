"""Text files as other tools write them: columns in any order, bare empty fields, doubled quotes."""

import pytest

from roadpulse.sources import scan_delimited, scan_report_csv
from roadpulse.sources.reports import scan_report_archive


def test_empty_fields_and_quotes_are_kept(spark, tmp_path):
    (tmp_path / "volume.csv").write_text('a;b;c\n;"";\\N\n"q""r";" x ";1\n')
    assert [tuple(r) for r in scan_delimited(spark, str(tmp_path / "volume.csv")).collect()] == [("", "", None), ('q"r', " x ", "1")]


def test_report_parts_are_read_by_their_own_headers(spark, tmp_path):
    run = tmp_path / "run_stamp=2024-04-01_06-00-00"
    run.mkdir()
    (run / "part-0.csv").write_text("Nama Segment,waktu,Durasi diatas 50%\nS 1,07:00,5.0\n")
    (run / "part-1.csv").write_text('note,waktu,Nama Segment,Durasi diatas 50%\n"a,b",08:00,"S ""2""",n/a\n')
    found = {r.segment: (r.start_time, r.duration_min) for r in scan_report_csv(spark, str(run)).collect()}
    assert found == {"S 1": ("07:00", "5.0"), 'S "2"': ("08:00", "n/a")}
    runs = {tuple(r) for r in scan_report_archive(spark, str(tmp_path)).select("run_stamp", "segment", "duration_min").collect()}
    assert runs == {("2024-04-01_06-00-00", "S 1", 5.0), ("2024-04-01_06-00-00", 'S "2"', None)}
    (run / "part-2.csv").write_text("segment,waktu\nS 3,09:00\n")
    with pytest.raises(ValueError, match="lacks header"):
        scan_report_csv(spark, str(run))
