"""Structured Streaming jobs.

Readings must be processed however late they arrive, so a watermark would give incorrect results, and a state
store without one would grow without bound. These jobs instead keep their state in tables and use ``foreachBatch``,
which lets them reuse the batch operators. Every job is idempotent, so replaying a batch is safe.
"""
