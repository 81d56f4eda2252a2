"""The warehouse assembled from the operators, its refresh job and its named queries."""
