"""The report over a table with the database's own column names, on invented rows."""

import pytest

from roadpulse.plans.report import publish_source_report


def source(spark, *rows):
    names = "`Nama Segment` string, kec_saat_ini double, waktu_saat_ini string, rata2_prosen_kec double, extra int"
    return spark.createDataFrame([(segment, 40.0, text, pct, 1) for segment, text, pct in rows], names)


def test_records_keep_the_source_names(spark, tmp_path):
    table = source(spark, (" A \"1\"", "3/7/2024 31500 PM", 50.0), ("A \"1\"  ", "3/7/2024 33030 PM", 99.0), ("B", "soon", 60.0), ("B", None, 10.0), ("C", "3/7/2024 31500 PM", 49.9))
    lookup = spark.createDataFrame([("A \"1\"",), ("A \"1\"",), ("B",), ("C",)], "segment string")
    for _ in range(2):
        found = {r.segment: r.record for r in publish_source_report(table, lookup, f"{tmp_path}/report").collect()}
    assert found == {
        'A "1"': '{"Nama Segment":"A \\"1\\"","waktu":"15:15","Durasi diatas 50%":15.5}',
        "B": '{"Nama Segment":"B","waktu":null,"Durasi diatas 50%":null}',
    }


def test_strict_mode_fails_on_unreadable_time_text(spark, tmp_path):
    lookup = spark.createDataFrame([("B",)], "segment string")
    good = source(spark, ("B", "3/7/2024 31500 PM", 60.0), ("B", None, 70.0), ("B", "soon", 10.0))
    path = f"{tmp_path}/report"
    assert publish_source_report(good, lookup, path, strict=True).count() == 1
    with pytest.raises(Exception, match="unreadable observation time: soon"):
        publish_source_report(source(spark, ("B", "soon", 60.0)), lookup, path, strict=True)
    assert spark.read.text(path).count() == 1
