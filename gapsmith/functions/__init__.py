"""Pure functions that build Column expressions."""
