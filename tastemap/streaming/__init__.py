"""Incremental versions of the jobs on Structured Streaming (see ``jobs``)."""
