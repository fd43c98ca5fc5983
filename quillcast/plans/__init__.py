"""End-to-end jobs. Every job takes ``(spark, data_dir)``, reads the raw tables
of ``data_dir`` with their declared schemas and returns a DataFrame; jobs that
must persist a result write it under the session's shared folder."""
