"""Reading and writing: input tables, atomically replaced output tables, saved indexes and scratch space."""
