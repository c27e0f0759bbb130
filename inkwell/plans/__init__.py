"""Plans: the named jobs and reports, each a function of ``(spark, root)``.

``root`` is the folder holding the input tables as ``<name>.parquet``.
"""
