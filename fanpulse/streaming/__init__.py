"""streaming of fanpulse."""
