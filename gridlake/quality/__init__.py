"""Data-quality reports on files, bronze rows and the stored time series."""
