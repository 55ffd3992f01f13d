"""txrisk: transaction-risk analytics on Spark DataFrames.

Loading and cleaning card-payment tables, leak-free history features, encoders and
scalers, reproducible sampling, class-weighted boosted trees, exact ranking metrics,
monitoring and streaming scoring, all expressed with the DataFrame, SQL, MLlib and
Structured Streaming APIs so that Spark plans and distributes the work.
"""

__version__ = "0.1.0"
