"""Column expressions shared by the metrics: epoch arithmetic, exact ratios, payload reads."""
