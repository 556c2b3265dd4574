"""Sinks that apply each load exactly once: folders, keyed tables, append-only tables and document collections."""
