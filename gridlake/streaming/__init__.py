"""Structured Streaming jobs.

Late readings are always accepted, so no job uses a watermark. Small state (per grid, month or file
name) is kept in Spark's state store; state that grows with the readings or notices is kept in
tables. Each job processes the available data and returns, or with ``every="30 seconds"`` keeps
polling in the background and returns its running query.
"""
