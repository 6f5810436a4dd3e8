"""sellerlens: retail sales analytics on Spark.

Turns a marketplace seller's raw sales and product sheets into clean,
report-ready tables: repaired products, order-level sales, customer
segments (RFM with density clustering or score rules), fast/slow/non-moving
stock and XYZ demand variability, plus the loading and upkeep jobs around
them. Every operator is a function from DataFrames to DataFrames so that
Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
