"""Continuous layer jobs on Structured Streaming.

Each job reads a source from its earliest position, applies the same
DataFrame functions as the batch code, and appends to a table through a
checkpointed file sink: a restart resumes from the checkpoint, and a record
is written exactly once.
"""
