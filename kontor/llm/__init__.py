"""Operators that turn a raw document corpus into training data.

Nothing else in the library imports this package.
"""
