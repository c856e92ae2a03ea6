"""Table I/O and storage: the data dictionary, readers, the warehouse and scratch space."""
