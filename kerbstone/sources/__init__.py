"""Data sources and sinks: raw deliveries, CSV files, stored tables, databases and JSON."""
