"""Operators that prepare a text corpus for training a language model.

Each operator takes DataFrames, returns a DataFrame, and documents how it handles edge-case rows.
`queries` applies them to the tables in a data folder. Nothing else in the library depends on this
package.
"""
