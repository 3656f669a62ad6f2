"""DataFrame -> DataFrame operators over traffic, users and telemetry."""
