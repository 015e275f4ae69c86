"""Reusable DataFrame operators: numbering, placement, grouping and running sums."""
