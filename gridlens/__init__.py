"""gridlens: consumption analytics for electricity distribution on Spark.

The package turns raw meter readings into a typed monthly panel, forecasts
demand for one series or many in parallel, computes planning KPIs, flags
suspicious readings per meter and summarises flag files.  Every operator is a
plain ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst can prune columns, push filters into the Parquet scan and plan the
shuffles.  ``gridlens.plans`` wires the operators to a folder of tables.
"""

__all__ = ["operators", "functions", "sources", "plans", "streaming", "session"]
