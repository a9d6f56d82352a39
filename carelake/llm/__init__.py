"""Operators that prepare text corpora for language-model training.

Each module holds one operator on Spark DataFrames; ``jobs`` applies them to a
folder of tables. All of them give defined results for null texts (treated as
empty), repeated rows, empty tables and extra columns of any name.
"""
