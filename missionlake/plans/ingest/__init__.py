"""Launch ingestion: API pages, validation, loads into the store and typed source records."""
