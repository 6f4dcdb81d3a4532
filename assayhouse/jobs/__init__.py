"""Batch jobs that modify stored tables.

Every job can be safely restarted after an interruption at any point: each write is atomic and idempotent,
and the write that dequeues the work comes last.
"""
