"""Warehouse jobs, organized into one package per layer or concern.

Functions that take ``(spark, data_dir)`` run a complete job on a landing directory and return the
result. Jobs that write tables also take a ``warehouse_dir``, which defaults to a temporary
warehouse under ``spark.checkpoint.dir``. The other functions take DataFrames, a ``RecordSource``
or a ``Warehouse`` and can be composed in a scheduler or notebook.
"""
