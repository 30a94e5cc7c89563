"""Reusable DataFrame operators: ids, top-k, factor solves, metrics, curves, clustering."""
