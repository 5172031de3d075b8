"""starloom: a Spark-native loader for sales star-schema warehouses.

Raw CSV deliveries arrive in load batches (country, customer, product and
sales files).  starloom conforms every delivered line to its declared type,
validates files all or nothing, stages accepted batches, assigns dense
surrogate keys at scale, and builds the star (three dimensions and a sales
fact) by full reload or by type-1 incremental upsert, recording failed steps
in a queryable error log.  Everything runs as DataFrame jobs over Parquet.
"""

__version__ = "0.1.0"
