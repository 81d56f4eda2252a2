"""DataFrame -> DataFrame operators of the warehouse, generic in column names where it matters."""
