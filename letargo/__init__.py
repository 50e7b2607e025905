"""letargo: dormant-account detection and notice preparation on Spark.

The library reads user and manager tables, classifies every account by the
days since its last login, attaches managers, builds per-manager digests,
leaves out recipients that an append-only ledger already lists, and writes
ready-to-deliver messages to an outbox table. Delivery receipts are then
reconciled back into the ledgers and into a per-run audit.

Everything is expressed as DataFrame plans so that Catalyst and adaptive query
execution choose the physical strategy; Python runs inside tasks only to decode
spreadsheet files and to keep per-key state in the streaming jobs.
"""

from letargo.policy import Policy, RunSettings

__all__ = ["Policy", "RunSettings"]
__version__ = "0.1.0"
