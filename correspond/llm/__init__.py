"""Operators that prepare text collections for training language models.

Every operator takes DataFrames and column names and works on whole texts of
any size.  ``queries`` holds ready-made jobs over a folder of tables; the
other modules hold one operator each.
"""
