"""I/O for input tables, CSV and JSON files, committed tables and scratch space."""
