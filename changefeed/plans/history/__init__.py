"""Current values, totals and writer audits for the append-only count history tables."""
