"""End-to-end jobs over named tables.  Every job takes ``(spark, root)``,
where ``root`` is the folder holding ``<table>.parquet``."""
