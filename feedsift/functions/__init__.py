"""Column expressions for JSON values, text, time and routes."""
