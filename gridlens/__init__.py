"""gridlens: explore warehouse query history and other large tables on Spark.

The library runs SQL over Parquet tables or a remote database, then lets a
caller page through the result, filter and sort it, group it with subtotals
at every level, drill into a group, apply a log of cell edits, select a row
and save the outcome.  Every step is a lazy DataFrame transformation; only
the page a caller asks for ever reaches the Spark driver.

Packages:

* ``gridlens.sources``   -- Parquet catalogs, SQL text, remote JDBC databases
* ``gridlens.sinks``     -- snapshots, delimited-text export, day-partitioned tables
* ``gridlens.operators`` -- latest-record selection, grouping, paging, filters, edits
* ``gridlens.functions`` -- column expressions shared by the operators
* ``gridlens.plans``     -- the query-history jobs built from the operators
* ``gridlens.streaming`` -- the same jobs over a stream of export files
"""

__version__ = "0.1.0"
