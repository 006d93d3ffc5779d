"""End-to-end jobs over the landed tables.

Each job takes ``(spark, data_dir, ...)``, reads the tables it needs from
``data_dir`` with declared schemas and returns a lazy DataFrame.
"""
