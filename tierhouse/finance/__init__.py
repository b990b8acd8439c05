"""Gold-layer business logic for the general ledger, payables and receivables, as DataFrame transformations."""
