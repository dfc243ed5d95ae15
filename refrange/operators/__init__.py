"""DataFrame-to-DataFrame transformations.

Operators are independent of table storage. Most are lazy and only build a plan; some first materialize an
intermediate table, or inspect a few rows to choose a join strategy.
"""
