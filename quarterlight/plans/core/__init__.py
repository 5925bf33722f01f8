"""Core tables: the current, typed version of every instrument, profile, period, price and statement."""
