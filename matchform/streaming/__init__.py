"""Structured Streaming forms of the incremental jobs.

Each stream reads newly landed files, runs its batch logic in
``foreachBatch`` and keeps its progress in a checkpoint folder, so a stopped
query resumes where it left off.  Writes made per micro-batch are idempotent:
re-running a batch after a failure gives the same tables.
"""
