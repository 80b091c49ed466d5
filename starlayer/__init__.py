"""Turn messy CRM and ERP extracts into a validated star schema with Apache Spark.

Rows pass through three layers: *bronze* (typed, uncleaned), *silver* (cleaned) and *gold* (two
dimensions and a sales fact). ``starlayer.plans.warehouse_build.build_warehouse`` runs all three.
"""
