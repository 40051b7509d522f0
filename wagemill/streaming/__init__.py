"""Structured Streaming jobs.

Every ``start_*`` function returns the running query. Without a trigger ``interval``, the query
processes all available data and terminates; with one, such as ``"1 minute"``, it runs until
stopped. A query restarted with the same ``checkpoint`` resumes where it left off.
"""
