"""showroom: sales-intelligence lakehouse jobs for a used-car dealer, built on Spark.

Raw CRM, web, chat, call, sales-ledger and assistant-trace feeds go through
bronze, silver and gold tables; reports, customer views and assistant
monitoring are DataFrame jobs over those tables.  Every job is a function
``(spark, root, **params) -> DataFrame`` whose ``root`` is the folder holding
the raw Parquet feeds; every reusable step is a ``DataFrame -> DataFrame``
operator built from Spark SQL built-ins.
"""

__version__ = "0.1.0"
