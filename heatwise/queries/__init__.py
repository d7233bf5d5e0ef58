"""Predefined queries over a directory of plant tables, each a function of ``(spark, data_dir)``.

Queries run the operators and jobs with the default plant configuration. Intermediate output is written to a
temporary folder that exists for the lifetime of the application.

Where a result can be expressed in SQL, a constant next to the query holds a DuckDB reference implementation,
written for clarity rather than scale. The tests compare each query against its reference SQL.
"""
