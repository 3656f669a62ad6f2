"""Structured Streaming: the speed layer's windowed totals, quarantine and telemetry state."""
