"""Runnable reports and batch jobs over a folder of tables.

Each function takes ``(spark, root)`` where ``root`` holds ``order_lines.parquet``,
``customer_master.parquet`` and ``product_catalog.parquet``, and returns a
``DataFrame``.
"""
