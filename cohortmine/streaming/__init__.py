"""Structured Streaming versions of the incremental jobs.

Measurements and delivered files land as Parquet files in a landing
folder; each job reads it with the file source, keeps its progress (and any
aggregation state) in a checkpoint folder and can be stopped and restarted
at any point without losing or double-counting rows.
"""
