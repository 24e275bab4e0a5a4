"""scantrail: parcel-tracking analytics on Spark.

Ingests EPCIS scan events from a landed feed, quarantines records that break
the contract, merges the rest idempotently, and builds a star schema (scan
fact, parcel journey snapshot, daily service scorecard) plus delivery
metrics, data-quality checks, masking and retention -- all as DataFrame
operations planned by Catalyst.
"""

__version__ = "0.1.0"
