"""Column-level helpers: text normalisation, instants, durations and counters."""
