"""Trade-declaration analytics on Apache Spark.

Reads customs import lines (or spreadsheet exports of them), cleans and
classifies them with column expressions, and computes headline KPIs, trends,
rankings, data-quality reports and published layers as DataFrame jobs.
"""

__version__ = "0.1.0"
