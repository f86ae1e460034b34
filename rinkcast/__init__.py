"""rinkcast: head-to-head game analytics on Spark.

The package turns saved hockey API responses and archived team game logs into
leakage-safe rolling team form, one matchup row per game, and a chronologically
evaluated win-probability model. Every step is a DataFrame function, so Catalyst
plans the whole job and executors do the work.

Subpackages
-----------
sources    readers and writers for response tables, logs, CSV and model tables
functions  column helpers: JSON variants, NaN handling, season labels
operators  DataFrame -> DataFrame building blocks (ingest, rolling, pairing,
           ordering, model, metrics, quality reports)
plans      end-to-end jobs composed from the operators
streaming  Structured Streaming versions of collection and rolling features
"""

__all__ = ["schemas"]
