"""Parse responses captured by monitoring collectors into metrics and time-series points."""
