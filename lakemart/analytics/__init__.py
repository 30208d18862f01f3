"""Sales, customer and product reports over all raw rows, including duplicates and returns."""
