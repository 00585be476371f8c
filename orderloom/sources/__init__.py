"""Data sources and sinks: input tables, landing files, warehouse tables and scratch storage."""
