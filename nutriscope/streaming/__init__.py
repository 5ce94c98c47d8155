"""Incremental preparation of indicator tables from raw extracts read as a stream."""

from nutriscope.streaming.prepare_stream import compact, read_quarantine, run_prepare_stream, start_prepare_stream

__all__ = ["compact", "read_quarantine", "run_prepare_stream", "start_prepare_stream"]
