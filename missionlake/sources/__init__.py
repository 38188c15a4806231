"""Data sources and sinks: the API, landed files, input tables and the store."""
