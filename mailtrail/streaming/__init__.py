"""Structured Streaming versions of the ingest and the rollups.

The streaming queries keep no streaming state and hand their output to the
next query through a table: the activity stream keeps the first
landing of every event through a registry of earlier batches and appends
facts; the delivery stream merges each batch's landings with the newest
earlier version of the same keys; rollups append per-batch partial
aggregates, and they and the report read the fact tables as file streams.  Sinks are written in ``foreachBatch`` so that a micro-batch replayed
after a failure rewrites the same output instead of adding to it.
"""
