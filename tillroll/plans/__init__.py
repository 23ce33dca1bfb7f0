"""Batch jobs, with one package per domain.

Every job is a function of ``(spark, source)`` that returns a DataFrame. Jobs that write output also take
``out_dir``; if it is omitted, they write to scratch space that lasts for the lifetime of the application.
"""
