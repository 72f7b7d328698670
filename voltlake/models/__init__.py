"""Models trained on fleet telemetry."""
