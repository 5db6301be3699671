"""Streaming jobs that process events as they arrive, instead of waiting for the nightly run.

Each module provides a job class that can be started on any stream, and a function that backfills
the job from the stored table and returns its result. Events can arrive weeks late, so no job
drops late data.
"""
