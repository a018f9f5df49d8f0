"""Relational building blocks: lookups, rankings, subtotals, retention and snapshots."""
