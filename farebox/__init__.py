"""farebox: fare-card transit analytics and settlement on Apache Spark.

The package is a library of functions from DataFrames to DataFrames:

- ``farebox.sources``   typed table readers, command-log validation, sinks.
- ``farebox.functions`` reusable Column expressions (fare rules, names, money).
- ``farebox.operators`` reporting, network, fare-rule and settlement operators.
- ``farebox.plans``     multi-step jobs that read tables and write versioned outputs.
- ``farebox.streaming`` Structured Streaming versions of settlement and totals.

Every operator takes DataFrames (or a :class:`farebox.sources.tables.Tables`
catalog) plus explicit parameters such as the clock (``as_of``) and seeds, and
returns a lazy DataFrame. Nothing is collected to the Spark driver.
"""

__version__ = "0.1.0"
