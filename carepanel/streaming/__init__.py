"""Incremental versions of the window extract, the hourly action aggregates and item coverage.

Event tables arrive as files in a source folder; each job reads them as a stream, joins the
fixed cohort windows and dictionary as static tables, and keeps a result table up to date.
No watermark is set: late rows must still update earlier hours, so state holds one entry
per result key, as large as the result table itself. Every job runs from a checkpoint
location, so a restart after a stop resumes without losing or repeating input files.
"""

from carepanel.streaming.jobs import (
    hourly_fluid_volume_stream, hourly_pressor_peak_stream, item_coverage_stream,
    window_readings_stream,
)

__all__ = ["window_readings_stream", "hourly_pressor_peak_stream",
           "hourly_fluid_volume_stream", "item_coverage_stream"]
