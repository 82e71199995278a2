"""Sales warehouse pipelines, built from the operators.

This package has two kinds of entry point. A *job* takes ``(store, tables)`` and maintains tables in
a caller-owned store. A *query* takes ``(spark, data_dir)`` and returns a DataFrame; if it needs to
write, it runs its job in a fresh store under ``spark.checkpoint.dir``.
"""
