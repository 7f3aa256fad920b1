"""Entry points for end-to-end jobs and reports that read source tables from a data directory.

Each takes `(spark, data_dir)` and returns its main result. Jobs that write also take a `warehouse` directory;
if it is omitted, they write to a new temporary directory, so a trial run does not affect existing data.
"""
