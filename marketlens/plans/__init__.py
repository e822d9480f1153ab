"""Report plans: functions from prepared tables to lazy DataFrames."""
