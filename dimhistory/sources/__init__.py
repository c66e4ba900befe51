"""Data sources and sinks: input tables and warehouse tables."""
