"""DataFrame-to-DataFrame operators for transaction-risk work."""
