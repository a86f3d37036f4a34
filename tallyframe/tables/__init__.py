"""Stored tables: atomically replaced catalog tables and versioned tables with history."""
