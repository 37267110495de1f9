"""Reusable DataFrame operators: cleaning, first-row selection, exact tiles, top-k, aggregates, profiles."""
