"""Schemas, readers, writers and catalog declarations."""
