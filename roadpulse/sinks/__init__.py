"""Writers for reports: CSV, JSON Lines and the run-stamped archive."""

from roadpulse.sinks.files import publish_report, sink_csv, sink_json_lines, sink_run_archive

__all__ = ["publish_report", "sink_csv", "sink_json_lines", "sink_run_archive"]
