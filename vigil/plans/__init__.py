"""Whole queries: functions of (spark, folder) returning a DataFrame over the stored tables."""
