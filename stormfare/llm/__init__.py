"""Operators that prepare text, pages and vectors for language-model training.

Each module holds one operator as functions from DataFrames to a DataFrame;
``queries`` applies them to the tables of a data folder. Nothing else in the
library imports this package.

Operators read only the columns they name, so further columns, whatever their
names, neither collide nor travel through shuffles.
"""
