"""quillcast: forecasting daily currency-pair series with text-derived signals on Spark.

The package is organised the way a data team reads a pipeline:

* ``sources``   - explicit table schemas, file readers and writers, tables kept by batch
* ``functions`` - Column -> Column helpers (dates, tickers, labels, tokens)
* ``operators`` - DataFrame -> DataFrame building blocks (series, profiles, joins,
  forecasts, text features, classifiers, web extraction)
* ``plans``     - end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame
* ``streaming`` - Structured Streaming versions of the ingestion jobs
"""

__version__ = "0.1.0"
