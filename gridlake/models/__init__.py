"""Models trained on hourly or daily aggregates of typed readings."""
