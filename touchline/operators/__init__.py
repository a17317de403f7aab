"""Generic DataFrame transformations with no football-specific logic.

Each is designed for skewed inputs, where one key may account for a large share of the rows.
"""
