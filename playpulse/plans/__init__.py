"""Jobs: read tables from a folder, run metrics or builders, and write results."""
