"""Sources and sinks: ledgers, outbox and audit tables, spreadsheet workbooks."""
