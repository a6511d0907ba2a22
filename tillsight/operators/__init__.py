"""Operators: functions from DataFrames to DataFrames over the store's tables."""
