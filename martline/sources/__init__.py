"""Reading the export and the order-entry tables; writing tables."""
