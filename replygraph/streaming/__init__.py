"""Structured Streaming versions of ingestion, deduplication and live counters.

Sources are file streams over the landing folders; every query keeps its
progress and state in a checkpoint location, so a stopped query restarted on
the same location neither loses nor repeats input. Appending sinks are file
sinks (their commit log makes output exactly-once); running counters are
upserted per micro-batch into versioned tables, idempotently by batch id.
"""
