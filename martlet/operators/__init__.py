"""Reusable relation operators: unions, caps, lookups, renames, type-2 history."""
