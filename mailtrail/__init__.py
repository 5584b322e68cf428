"""mailtrail: email-campaign response analytics on Spark.

Landed vendor feeds (activity events, forward-to-a-friend deliveries and the
contact directory) are validated into month-partitioned fact tables, a contact
dimension with frozen campaign attribution is kept up to date, and response
reports, extracts, rollups and run-ledger audits are produced.  Every operator
is a plain ``DataFrame -> DataFrame`` function built from Spark's built-in
expressions, so Catalyst can push filters into the Parquet scans, prune
columns and pick join strategies.
"""

__version__ = "0.1.0"
