"""Operators that turn raw web text into training data: filters, scans, de-duplication, packing.

Each module holds one operator as a function from DataFrames to a DataFrame; ``queries`` applies
them to whole tables of a folder.  Nothing else in the library imports this package.
"""
