"""The audit and cleaning jobs over the shop exports.

Modules ending in ``_jobs`` hold the entry points: functions taking a Spark
session and the folder of exports and returning a DataFrame.
"""
