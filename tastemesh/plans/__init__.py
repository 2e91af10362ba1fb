"""Execution strategies that bound task size: staged tables, salted joins and tiled sparse products."""
