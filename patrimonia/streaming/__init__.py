"""Structured Streaming versions of the cleaning and reporting jobs.

Every query is checkpointed and writes to an exactly-once sink, so a query
stopped at any point and started again with the same checkpoint resumes with
no row lost or counted twice.
"""
