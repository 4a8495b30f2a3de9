"""cairn: Spark-native warehouse jobs for a construction and haulage group.

The package turns raw operational feeds (HR extracts, approved payroll time,
telematics, safety cases, ledger balances, receivables, haulage lines, weigh
tickets and an event outbox) into history tables, dimensions, facts and
reports.  Everything is expressed with the DataFrame API so that Catalyst can
push filters into the Parquet scans, prune columns and choose join strategies
at run time.

Layout:

* ``sources``   -- declared schemas and readers for the raw tables, landing of
                   API pages and spreadsheet cell tables.
* ``functions`` -- Column expressions (text cleaning, date parsing, keys).
* ``operators`` -- generic DataFrame -> DataFrame building blocks (latest row
                   per key, SCD2 history, rolling windows, interval algebra,
                   densification, reconciliation, data-quality rules, outbox).
* ``plans``     -- the domain jobs composed from them (workforce, finance,
                   fleet, haulage, safety, outbox, quality, warehouse build).
* ``streaming`` -- Structured Streaming versions of the continuous jobs.
"""

__version__ = "0.1.0"
