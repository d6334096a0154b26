"""Readers and writers: raw records, exported and scored review files,
per-app exports, persisted tables and warehouse tables."""
