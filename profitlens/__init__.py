"""profitlens: retail profit profiling and modelling on Spark.

The library is a set of functions from DataFrame to DataFrame. ``sources``
reads and parses input, ``functions`` holds column expressions, ``operators``
holds reusable statistics, splitting, feature and model steps, ``plans`` wires
them into the jobs a data team runs, and ``streaming`` holds the
Structured Streaming versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"
