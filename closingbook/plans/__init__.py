"""Named jobs. Each takes (spark, data_root) and returns a DataFrame.

``data_root`` is a folder holding the input tables as ``{name}.parquet``.
"""
