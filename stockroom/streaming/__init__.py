"""Structured Streaming jobs over the raw tables.

Streams read a folder of Parquet files as they land. Each job keeps its
progress in a checkpoint folder, so it can be stopped and started again at
any point. Sinks written from ``foreachBatch`` key every write by the batch
id and overwrite it on replay, so a batch that runs twice after a failure
writes its output once. Results are read from these logs, merging per key
when a later batch supersedes an earlier one.
"""
