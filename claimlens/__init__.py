"""claimlens: health-insurance claim analytics and provider fraud screening on Spark.

The library turns raw claim, patient and provider-label tables into cleaned
claim tables, exploratory reports, a shared-physician provider graph, a
per-provider feature table and fraud classifiers, all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
