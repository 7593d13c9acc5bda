"""loglens: log analytics on Spark.

Turns shipped application log lines into parsed, day-partitioned tables and
answers questions about them (level distributions over time, error hot
spots, message lengths, pattern hits, shipping delays), generates
reproducible synthetic logs at scale, and keeps tables and reports current
as late lines arrive, in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
