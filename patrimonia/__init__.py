"""Client investment-holdings analytics on Spark.

The package ingests delivered position feeds and code catalogs, repairs rows
whose cells slid into the wrong column, deduplicates and imputes them, types
them, and builds portfolio views, client reports, data-quality profiles and
k-means client segments. Every operator is a function from DataFrames to a
DataFrame, so jobs compose with ``DataFrame.transform`` and stay lazy until a
sink writes them.
"""

__version__ = "0.1.0"
