"""Models of the warehouse, composed from the generic operators."""
