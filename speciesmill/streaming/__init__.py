"""Structured Streaming jobs.

Each job stores its tables and checkpoint in its output directory. When restarted with the same directory, it resumes
from the checkpoint with exactly-once semantics.
"""
