"""Structured Streaming ingestion and incremental milestones / scorecard."""

from scantrail.streaming.scan_stream import ScanStream, scan_feed_stream

__all__ = ["ScanStream", "scan_feed_stream"]
