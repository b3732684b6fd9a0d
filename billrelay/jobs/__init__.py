"""Jobs that modify stored data. Each can be safely rerun after an interruption at any point."""
