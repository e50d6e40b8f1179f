"""lodgeflow: a Spark-native engine for rental-listing snapshots.

It cleans landed snapshot rows, merges them into a normalised, pseudonymised
set of six stored tables with versioned all-or-nothing publishing, checks
their integrity, and computes exact-decimal reports on host concentration,
ratings, leading neighbourhoods and the mix of short- and long-term stays.

Every operator is a ``DataFrame -> DataFrame`` function; only the sources,
sinks and load plans touch storage.
"""

__version__ = "0.1.0"
