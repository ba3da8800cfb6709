"""quayside: a customer and order warehouse built on Apache Spark.

Raw extracts are loaded into versioned Parquet tables, cleaned by staging functions, turned
into a customer dimension, an order fact and revenue reports, and checked by data-quality
suites that return the offending records. Every operation is a DataFrame function planned by
Catalyst; see the README for the module map.
"""

__version__ = "0.1.0"
