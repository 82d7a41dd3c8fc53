"""Structured Streaming jobs: feed ingest, hourly rollup, congestion alerts and feed health.

Every job keeps its progress and state under a checkpoint folder and writes
its output so that a replayed micro-batch leaves the same result, so a job
may be stopped at any point and restarted from its checkpoint.
"""
