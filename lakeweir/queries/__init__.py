"""Entry points that run the jobs and reports on a folder of Parquet tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output use a
new folder under the session's shared checkpoint folder, and return the written data.
"""
