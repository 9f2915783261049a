"""Structured Streaming jobs: incremental counts, refreshed rankings, live lookups.

Every job keeps its progress in a checkpoint folder and writes through
``foreachBatch`` sinks keyed by the micro-batch id: a batch replayed after a
restart overwrites its own output instead of adding to it, so restarts
neither lose nor repeat rows. Once-only processing of repeated deliveries
uses Spark's checkpointed deduplication state.
"""
