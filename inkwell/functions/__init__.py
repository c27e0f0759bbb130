"""Column builders: per-image math expressed as Spark column expressions."""
