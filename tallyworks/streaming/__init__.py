"""Structured Streaming jobs that keep reports up to date as files arrive.

Each job stores its checkpoint and output in one directory. When restarted on that directory, it resumes
from the checkpoint with exactly-once semantics.
"""
