"""Column expressions for money, dates, business labels and parsing strings into typed values."""
