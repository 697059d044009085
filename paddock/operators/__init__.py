"""Table operators: cleaning, the per-race report, feed merges and quality reports."""
