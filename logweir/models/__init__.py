"""Models trained on logs. Spark first aggregates the logs into counts and sums, which are then used for fitting."""
