"""Structured Streaming versions of the jobs.

Each takes a streaming DataFrame and returns an unstarted writer, so the caller chooses the trigger and the
checkpoint location. Spark replays a micro-batch if the query stops before committing it, so every sink here is
idempotent. Watermarks are not used because late rows must never be dropped.
"""
