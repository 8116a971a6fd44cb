"""meterbook: taxi trip loads, staging, marts and data tests on Spark.

The package turns landed monthly trip files of the green and yellow services
into organised month folders, partitioned trip tables, staged and deduplicated
trips, a borough-level fact table, revenue marts and data-quality reports.
Every step is a DataFrame-to-DataFrame function or a job over paths, so it
runs unchanged on a laptop and on a cluster.
"""

__version__ = "0.1.0"
