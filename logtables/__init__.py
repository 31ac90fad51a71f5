"""Service-log analytics on Spark.

Parse and normalize JSON service logs from a message topic or a document history, compute windowed
per-service traffic, error and latency metrics, raise alerts, answer dashboard queries and keep the
results in tables that can be replayed safely.  Every transform is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so it runs the same on batch and streaming input.
"""

__all__ = ["schemas"]
