"""Generic DataFrame operators: keys, lookups, history, checks, sketches, mining."""
