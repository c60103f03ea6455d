"""Whole jobs: functions of (spark, data_dir) that read the tables and return a DataFrame."""
