"""Sinks: text, LIBSVM, CSV, Parquet and per-image file outputs."""
