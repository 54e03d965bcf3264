"""Typed reads of the input tables, and idempotent writers."""
