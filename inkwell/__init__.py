"""inkwell: distributed handwritten-digit data processing on Apache Spark.

Image archives, bitmaps, raw byte files and labelled text samples are loaded
as DataFrames; class-template, projection and block-convolution features are
computed as column expressions or Arrow-batched NumPy; feature tables are
joined, models are trained and tuned with Spark ML, and evaluation reports are
plain aggregates.  Every public entry point takes and returns DataFrames.
"""

__all__ = ["session", "sources", "sinks", "functions", "operators", "plans", "streaming"]
