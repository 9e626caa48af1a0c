"""Ad retargeting analytics on Spark.

From shop activity logs (search and purchase events, as files or as a stream) the
library finds shoppers who searched a category without buying in it, ranks
products by purchases, and chooses what to show each shopper.  It also covers the
data work around that: log ingestion and archiving, incremental refresh of the
stored result tables, and preparation of the user and product dimensions.

Every operator is a plain function from DataFrames to a DataFrame, so the same
transforms serve batch jobs, Structured Streaming micro-batches and lookups.
"""

__version__ = "0.1.0"
