"""Structured Streaming variants of ingest and daily revenue.

Landed files arrive as a stream.  The file source never splits a file
across micro-batches, so each batch can assess whole files (a malformed
record spoils its file) with the same batch code as the jobs.  Each batch
writes into its own ``batch_id=<n>`` folder, replacing it on a replay, so a
restart after a stop neither loses nor doubles rows; the stream's checkpoint
folder records which files are done.
"""
