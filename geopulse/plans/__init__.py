"""Jobs: each reads the landed tables from a folder and runs one operator chain.

Every job is a function ``job(spark, tables_dir, **parameters) -> DataFrame``
with the dashboard's saved settings as defaults.
"""
