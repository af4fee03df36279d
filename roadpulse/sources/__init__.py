"""Readers for the inputs: the readings table, lookup and volume files, saved reports."""

from roadpulse.sources.delimited import scan_delimited, scan_segment_lookup
from roadpulse.sources.jdbc import scan_jdbc
from roadpulse.sources.reports import scan_report_archive, scan_report_csv
from roadpulse.sources.tables import read_table

__all__ = [
    "read_table",
    "scan_delimited",
    "scan_jdbc",
    "scan_report_archive",
    "scan_report_csv",
    "scan_segment_lookup",
]
