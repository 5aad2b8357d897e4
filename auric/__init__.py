"""auric: a medallion pipeline and analytics library for marketplace exports on Spark.

Raw CSV exports become a bronze Parquet layer, are cleaned into a silver layer by four
generic rules, and are modelled as a gold star schema (an order-item fact and customer and
product dimensions).  Analytics, data-quality, incremental, streaming, sketch, graph and
model jobs run over those layers.  Every job is a lazy DataFrame plan built from Spark's own
functions, so Catalyst prunes, pushes down and picks the join strategy.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
