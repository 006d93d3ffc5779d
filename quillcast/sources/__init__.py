"""Readers with declared schemas, corrections of landed tables, and sinks."""
