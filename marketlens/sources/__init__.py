"""Reading raw marketplace tables, loading them into typed tables, and
publishing written outputs."""
