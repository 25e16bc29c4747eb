"""codeframe: data dictionaries, microdata preparation and geospatial tables as Spark jobs.

Every public function takes and returns Spark DataFrames.  Query-level jobs take
``(spark, base)`` where ``base`` is the folder (or URI) holding the lake's Parquet
tables, and return the result DataFrame without collecting it.
"""

__version__ = "0.1.0"
