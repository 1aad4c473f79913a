"""Predefined jobs that read a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that write output do so under `output_dir`. If it is omitted, they write to a temporary folder
that lasts for the lifetime of the application. No job modifies the data folder.

Each module has a companion `<module>_sql.py` with reference queries in plain DuckDB SQL, which are
not designed to scale. The tests validate the jobs' results against those queries.
"""
