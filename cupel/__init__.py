"""Cupel transforms CRM and ERP extracts into a sales star schema on Spark.

Raw rows land in *bronze*, are cleaned into *silver* and are published as dimensions and a fact table in *gold*.
"""

__version__ = "0.1.0"
