"""Reports on demand, generation and load shedding.

Each report takes typed readings with one row per grid and timestamp. Unlike the gold layer, reports
ignore NaN and infinite values as well as nulls, and do not round their results.
"""
