"""Execution strategies that bound the operators' per-task workload: salted joins, tiled products, scratch tables."""
