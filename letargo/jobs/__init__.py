"""Ready-to-run jobs over a folder of tables.

Every job takes ``(spark, folder)`` plus keyword parameters with the defaults
of the standard run, reads the tables it needs from ``<folder>/<name>.parquet``
and returns a DataFrame. Jobs that write (outbox, audit, ledgers, quarantine)
do so under a fresh folder below the session's checkpoint folder and return
what they stored, read back.
"""

import datetime as dt

# Defaults of the standard notice run.
RUN_DATE = dt.date(2026, 7, 1)
RUN_ID = "run-20260701"
SENDER = "avisos@empresa-demo.test"
