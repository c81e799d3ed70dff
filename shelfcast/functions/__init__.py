"""Column expressions: calendar parts, keyword flags, rounding rules, time zones."""
