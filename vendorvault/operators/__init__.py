"""Reusable DataFrame operators: deduplication, numbering, type-2 folding, graph and similarity joins."""
