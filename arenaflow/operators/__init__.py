"""DataFrame -> DataFrame operators over battle telemetry."""
