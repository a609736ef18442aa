"""Reading and writing: input tables, raw archives, publishers, the lake and keyed tables."""
