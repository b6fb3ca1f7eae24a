"""orderlens: e-commerce order analytics on Apache Spark.

Batch reports (sales per product, price-change logs, catalogue structuring) and
streaming jobs (location activity over sliding and tumbling windows) expressed as
DataFrame and Structured Streaming plans.  Every operator is a plain
``DataFrame -> DataFrame`` function so that it composes with the rest of a Spark
pipeline and lets Catalyst plan the work.
"""

__version__ = "0.1.0"
