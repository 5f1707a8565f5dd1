"""Reading and writing: raw files, listings, the cleaned store, keyed tables and scratch space."""
