"""Continuous and resumable versions of the pipelines.

``packed_feed`` and ``responses`` are Structured Streaming jobs whose progress and state
live in a checkpoint folder; ``incremental`` cleans export files one by one and records
each finished file, so a stopped run resumes where it left off.
"""
