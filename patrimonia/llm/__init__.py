"""Operators that prepare a text corpus for training language models.

Each module is one operator: a function from DataFrames to a DataFrame, and a
function of (session, folder of tables) that runs it over stored tables.
"""
