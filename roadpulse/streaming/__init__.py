"""Structured Streaming versions of the jobs: readings arrive as files in a landing folder.

Every query keeps a checkpoint, so a stopped query resumes where it left
off, and writes through sinks that tolerate a replayed micro-batch.
"""
