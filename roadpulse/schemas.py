"""Declared schemas of the inputs and the report files.

Speed readings come from a database table, the lookup and volume counts from
`;`-separated text files, and saved reports from CSV files written by earlier
runs.  Declaring the types keeps reads free of inference and lets the scans
prune columns.
"""

from pyspark.sql import types as T

WEEKS = 12
"""Number of weekly history columns carried by every reading."""

WEEK_TIME_COLUMNS = [f"week_time_{i}" for i in range(1, WEEKS + 1)]
WEEK_SPEED_COLUMNS = [f"week_speed_{i}" for i in range(1, WEEKS + 1)]

READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("segment", T.StringType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("observed_text", T.StringType()),
        *[T.StructField(c, T.StringType()) for c in WEEK_TIME_COLUMNS],
        *[T.StructField(c, T.DoubleType()) for c in WEEK_SPEED_COLUMNS],
        T.StructField("speed_pct", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
"""One row per loaded speed reading, as the source table holds it."""

SOURCE_COLUMNS = [
    "segment",
    "speed",
    "observed_text",
    *WEEK_TIME_COLUMNS,
    *WEEK_SPEED_COLUMNS,
    "speed_pct",
]
"""The 28 columns the report job reads from the readings table."""

SOURCE_HEADER = {
    "Nama Segment": "segment",
    "kec_saat_ini": "speed",
    "waktu_saat_ini": "observed_text",
    **{f"waktu_minggu_{i}": f"week_time_{i}" for i in range(1, WEEKS + 1)},
    **{f"kec_{i}": f"week_speed_{i}" for i in range(1, WEEKS + 1)},
    "rata2_prosen_kec": "speed_pct",
}
"""Column names of the readings table in its database and the column each becomes."""

SEGMENT_ROADS = T.StructType(
    [
        T.StructField("segment_no", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("road", T.StringType()),
    ]
)

LOOKUP_HEADER = {"No": "segment_no", "Nama Segmen": "segment", "Nama Ruas": "road"}
"""Header names of the segment lookup file and the column each becomes."""

VOLUME_COUNTS = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("counted_text", T.StringType()),
        T.StructField("vehicle_class", T.StringType()),
        T.StructField("vehicle_count", T.StringType()),
    ]
)

SAVED_REPORTS = T.StructType(
    [
        T.StructField("run_stamp", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("duration_text", T.StringType()),
    ]
)

REPORT_HEADER = {"Nama Segment": "segment", "waktu": "start_time", "Durasi diatas 50%": "duration_min"}
"""Header names of a written duration report and the column each holds."""

REPORT = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("duration_min", T.DoubleType()),
    ]
)

TABLES = {
    "speed_readings": READINGS,
    "segment_roads": SEGMENT_ROADS,
    "volume_counts": VOLUME_COUNTS,
    "saved_reports": SAVED_REPORTS,
}
