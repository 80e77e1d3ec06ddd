"""plans of fanpulse."""
