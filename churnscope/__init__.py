"""churnscope: customer-retention analytics on Spark.

Rolls billing, support, login, transaction and survey tables up to one row
per customer, derives behavioural features, fits and applies churn models,
clusters customers into named segments, and produces lift tables, cohort
reports, data profiles and ranked campaign lists.  Everything is expressed
with the DataFrame API, Structured Streaming and MLlib, so the same code runs
on a laptop and on a cluster.
"""

from churnscope.constants import AS_OF

__all__ = ["AS_OF"]
