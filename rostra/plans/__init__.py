"""The enrollment report's datasets and reports as functions of a data folder.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``, and returns a DataFrame."""
