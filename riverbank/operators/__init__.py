"""Multi-column transforms: ledger layers, change ranking and merge, audits, page reports."""
