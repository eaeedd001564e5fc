"""Read datasets and raw files, and store transactions partitioned or bucketed by client."""
