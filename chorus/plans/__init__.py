"""Ready-made jobs over a folder of Parquet tables.

Each job takes (spark, tables_dir), reads the tables it needs by name, runs
one report or load with its standard parameters, and returns the result as a
DataFrame.  Jobs that write put their tables in a fresh folder under the
session's shared checkpoint directory.
"""
