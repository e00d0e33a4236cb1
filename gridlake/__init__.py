"""Bronze, silver and gold layers for power-grid telemetry, on Apache Spark."""
