"""Named queries over a folder of tables: each takes ``(spark, tables_dir, **params)``.

Tables are read from ``<tables_dir>/<name>.parquet``.  Every query returns a
lazy DataFrame; nothing is collected.
"""
