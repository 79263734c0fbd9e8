"""Structured Streaming versions of the ingest, audit and report jobs.

Row-by-row jobs (ingest, lookup audit, null pre-check, premium validation) are
stream-to-file-sink queries: the sink's log and the checkpoint make each row land
exactly once, also across restarts. Jobs whose result depends on a whole policy or
month (orphan savings, model points) store each micro-batch idempotently and rebuild
the months the batch touched, replacing only those months of their output.
"""

__all__ = [
]
