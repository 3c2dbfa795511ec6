"""DataFrame operators of the telemetry lakehouse, one module per concern."""
