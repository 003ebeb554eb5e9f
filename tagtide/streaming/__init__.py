"""Structured Streaming jobs. Each takes streaming DataFrames and `StreamSettings`, and returns a running `Job`.

Jobs that only append to a topic or sink are functions. Jobs that maintain tables are classes: their
attributes are the tables under one directory, `start` runs the query that populates them, and `current`
reads the job's result from any session at any time.
"""
