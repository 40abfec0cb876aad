"""Structured Streaming jobs over raw deliveries.

Every job reads a table folder as a file stream, keeps exact state in
Spark's checkpointed state store and writes each micro-batch's updated rows
to a batch-log table (see :mod:`panelcast.streaming.sinks`).  Stopping and
restarting from the same checkpoint resumes after the last committed batch.
"""
