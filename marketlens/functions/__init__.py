"""Column expressions shared by the loads and reports.  All are built-in
Spark expressions, so they run inside generated code on the executors."""
