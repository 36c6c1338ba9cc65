"""Jobs: each reads a folder of tables and returns a DataFrame.

Functions named ``*_job`` take ``(spark, tables_dir)``; the operator
functions they compose take and return DataFrames.
"""
