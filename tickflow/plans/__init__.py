"""End-to-end jobs over one snapshot folder of input tables.

Each public job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs
that build a lake layer write it under the session's shared folder and return
the stored layer, read back.
"""
