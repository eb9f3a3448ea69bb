"""Table-level operators: conform, date normalisation, type inference, sinks, run log."""
