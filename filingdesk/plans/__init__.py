"""Transformation logic, written as plans: functions from DataFrames to a DataFrame.

Each plan is defined alongside its query, a function of ``(spark, data_dir)`` that applies the plan
to the tables in a data directory. Plans do not maintain tables; see ``filingdesk.jobs`` for that.
"""
