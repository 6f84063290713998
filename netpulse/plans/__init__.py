"""Runnable jobs and reports: functions of (spark, data folder) -> DataFrame."""
