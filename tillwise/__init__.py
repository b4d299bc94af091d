"""tillwise: retail invoice analytics on Spark.

Turns landed invoice-line extracts into cleaned sales and returns, a quality
audit, point-in-time customer features and churn scores, revenue anomaly
detection, period comparisons, product analyses and RFM segments.  Every
operator is a function from DataFrames to DataFrames; the jobs in
``tillwise.plans`` read a folder of Parquet tables and compose them.
"""

__version__ = "0.1.0"
