"""Read-only analytical queries over orders, stock and ledgers."""
