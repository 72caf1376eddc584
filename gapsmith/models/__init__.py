"""Models that are fitted, saved and applied with Spark."""
