"""Jobs over a folder of stored tables.

Every job takes ``(spark, tables_dir)``: it reads the tables it needs from
``tables_dir`` (``<name>.parquet``), runs its plan and returns the result as
a DataFrame.  Jobs that write keep their output under a fresh folder of the
session's checkpoint root, since the input folder is treated as read-only.
"""
