"""Runnable jobs: each takes a Spark session and the folder holding the
landed tables, and returns a DataFrame.

``jobs.queries`` are read-only: they plan the warehouse lazily from the
landed tables and return the requested layer or report. ``jobs.pipelines``
write a warehouse (under the cluster's shared ``spark.checkpoint.dir``) and
return the stored result read back. ``jobs.streams`` run the feed through
Structured Streaming.
"""
