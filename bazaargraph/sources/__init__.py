"""Data sources and sinks: tables, landing folders, histories and scratch space."""
