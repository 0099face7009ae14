"""lorekeep: Spark jobs for a rules-reference wiki.

The library turns stored crawl responses and scraper exports into catalog
records, inverted indexes, link-graph ranks and combat state tables.  Every
operator is a function from DataFrames to a lazy DataFrame built with the
public PySpark API; the named jobs in :mod:`lorekeep.plans` read the tables
from a folder and return their result.
"""

__version__ = "0.1.0"

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
