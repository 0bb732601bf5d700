"""Reusable DataFrame operators: checks, upserts, latest-row picks, as-of lookups, stock ranking."""
