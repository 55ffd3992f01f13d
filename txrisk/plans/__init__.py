"""Jobs over the payment tables: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is the folder holding one Parquet dataset per table (``payments.parquet``,
``risk_scores.parquet`` and so on).
"""
