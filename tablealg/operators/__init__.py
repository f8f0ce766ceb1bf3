"""Operators over matrix and vector tables: assembly, layout, products,
aggregates and the neighbour stencil."""
