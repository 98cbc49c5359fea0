"""Read-only reports on deliveries and the ledger, for bookkeepers and auditors."""
