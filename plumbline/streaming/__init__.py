"""Structured Streaming jobs: the same logic as the batch jobs, fed incrementally.

Every job keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off.  Sinks are either Spark's file sink (exactly
once by its commit log) or ``foreachBatch`` writers that store each
micro-batch under its batch id, so a replayed batch replaces its own
output instead of adding to it.
"""
