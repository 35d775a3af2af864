"""Structured Streaming jobs: landing files as they arrive and curating lake
batches as they arrive.

Every job writes through ``foreachBatch`` into a versioned table store.  The
store's log records the last micro-batch applied per stream in the same
entry that switches in its data, so a micro-batch that Spark replays after a
failure is recognised and skipped: each file or lake batch is applied
exactly once, and a restarted query resumes from its checkpoint.
"""
