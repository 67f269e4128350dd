"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a directory, starts a query and returns it. By default the query
processes all available data and stops; with a trigger interval in ``every``, such as ``"1 minute"``, it keeps
running. The directory holds the job's checkpoint and tables. A job restarted with the same directory resumes
without losing or duplicating rows.
"""
