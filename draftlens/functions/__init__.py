"""Column expressions shared by the reports (ratios, rounding, flags, labels)."""
