"""cartwheel: customer and purchase analytics on Spark.

Profiles and cleans user records, flattens JSON purchase histories against a
product catalog, selects high-value customers, summarises payments and seasonal
demand, and mines association rules and purchase sequences.  Every operator is
a function from DataFrames to a DataFrame; nothing runs on import and the
caller owns the SparkSession.
"""

__version__ = "0.1.0"
