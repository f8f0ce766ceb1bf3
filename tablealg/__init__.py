"""tablealg: sparse linear algebra and Jacobi solving on Spark DataFrames.

Matrices are tables of cells ``(i, j, v)``, vectors are tables ``(i, v)``
with a row for every index, and every operator is a Spark SQL plan of joins,
aggregations and windows.  Sub-packages:

* ``sources``   – table readers, generators and text import/export
* ``functions`` – column expressions shared by the operators
* ``operators`` – assembly, layout changes, products, norms and checks
* ``plans``     – the Jacobi solver loop and the end-to-end jobs
* ``streaming`` – Structured Streaming ingestion of contributions
"""

__version__ = "0.1.0"
