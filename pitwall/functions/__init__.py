"""Column expressions for time texts, start instants and names."""
