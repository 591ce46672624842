"""Batch jobs. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` is a directory of Parquet tables. Jobs that write output also take `out_dir`, where each
run publishes a new release. If it is omitted, they write to scratch storage that lasts until the
application ends. The `sql` directory has an equivalent SQL query for each job with exact results.
"""
