"""Column expressions for numeric sanitization, timestamps, JSON parsing and dashboard labels."""
