"""Column expressions. These functions perform no I/O and trigger no shuffles."""
