"""salesmart: a Spark-native batch warehouse for retail order lines.

Raw order-line deliveries are checked, typed, cleaned and gated on data
quality, then loaded into a star schema (customer, product, region and
calendar dimensions around a sales fact table) with stable surrogate keys,
and summarised into daily KPI cells.  Every step is a DataFrame-to-DataFrame
function, so Catalyst plans, prunes and distributes the whole chain.
"""

__version__ = "0.1.0"
