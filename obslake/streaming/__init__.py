"""Structured Streaming jobs that keep the tables up to date as data arrives.

Every `start_*` function takes a warehouse and a streaming DataFrame and returns the running query.
By default the query processes all available data and stops; with `every="1 minute"` it keeps running
at that trigger interval. Checkpoints are stored in the warehouse, so a restart resumes without losing
or duplicating rows. Output tables do not depend on file order or micro-batch boundaries.
"""
