"""Per-room request reports on Spark: cleaning, calendar buckets, pivots with margins,
subtotal tables, size mix, coverage gaps, partitioned outputs and delivery plans."""
