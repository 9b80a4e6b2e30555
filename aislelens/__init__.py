"""aislelens: household retail analytics on Spark.

Segments households by recency, frequency and spend; measures campaign
incrementality with difference in differences; scores coupon dependency and
retention; mines commodity affinities; recommends segment targeting; and rolls
everything up into evidence tables and ranked insights. Every operator is a
DataFrame function built from Spark's own expressions.
"""

__version__ = "0.1.0"
