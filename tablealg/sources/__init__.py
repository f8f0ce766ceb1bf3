"""Readers of the input tables, generators of standard matrices and vectors,
and the text formats matrices travel in."""
