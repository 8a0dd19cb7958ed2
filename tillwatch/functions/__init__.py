"""Column expressions for data cleaning, date and time arithmetic, and row comparison."""
