"""Readers for the landed feed tables and the stored feed cursor."""

from scantrail.sources.tables import SOURCE_TABLES, read_source
from scantrail.sources.pages import unwrap_feed_pages

__all__ = ["SOURCE_TABLES", "read_source", "unwrap_feed_pages"]
