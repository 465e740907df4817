"""martline: a PySpark warehouse loader for retail order data.

It turns the flat order-line export into a normalized order model and the
order-entry database into a star schema, with data-quality reports and the
analytics that run on the result. Everything is expressed with the DataFrame
API so Catalyst plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
