"""The analyses of each business area, as DataFrame operators and runnable jobs.

Every module holds three kinds of things:

* operators ``name(df, ...) -> DataFrame`` that take the raw tables as
  DataFrames and keep their parameters as keyword arguments;
* runners ``run_name(spark, tables_dir) -> DataFrame`` that read the raw
  Parquet tables under their declared schemas and apply the operator;
* ``NAME_SQL`` constants: the same analysis written independently in plain
  SQL over tables of the same names, used as a cross-check in the tests.
"""
