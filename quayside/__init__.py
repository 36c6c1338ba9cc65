"""quayside: maritime analytics on Apache Spark.

Turns AIS position reports into port calls and behaviour events, maintains a
table of port polygons (merging overlaps, adding missing ports, attaching
nearby place names) and reports port traffic. Every operator is a function
from DataFrames to DataFrames; the ``plans`` modules wire them into jobs that
read a folder of tables.
"""

__all__ = ["session", "schemas"]
