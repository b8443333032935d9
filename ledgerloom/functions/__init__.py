"""Column expressions: payload extraction, classification rules, units."""
