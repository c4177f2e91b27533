"""Profiling operators: functions from DataFrame to lazy DataFrame.

Every operator takes optional grouping ``keys``; with keys the same
metrics are computed independently inside each group (for example each
export version of a table), with no extra pass per group.
"""
