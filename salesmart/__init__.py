"""salesmart: a Spark-native retail order warehouse.

Stored order-service responses are validated and flattened into staged
header and line tables, which feed a bronze / silver / gold star schema
(date, customer, product and location dimensions, a line-grain sales fact,
daily and monthly summaries), key-quality checks and incremental loads.
Everything is expressed with the public DataFrame, SQL and Structured
Streaming APIs so Catalyst plans the work and the cluster runs it.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
