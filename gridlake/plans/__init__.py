"""Batch jobs that move readings through the bronze, silver and gold layers."""
