"""Jobs and reports over a folder of domain tables.

Each public function takes a Spark session and the folder that holds the
tables (``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs also
write their tables, by default under the session's shared folder.
"""
