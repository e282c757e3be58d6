"""Reusable DataFrame steps: unnesting, top-k, listing-order ranks, lookups, null-safe joins, sketches and graphs."""
