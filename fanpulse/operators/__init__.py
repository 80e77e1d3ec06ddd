"""operators of fanpulse."""
