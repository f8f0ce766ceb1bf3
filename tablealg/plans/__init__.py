"""Iterative plans (the Jacobi loop) and the end-to-end jobs built on the operators."""
