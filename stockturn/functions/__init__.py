"""Column expressions for feed field formats, money, statuses and text normalization."""
