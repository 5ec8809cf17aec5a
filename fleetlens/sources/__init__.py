"""Data sources and sinks: schemas, input folders, output tables, databases and dumps."""
