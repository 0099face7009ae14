"""Reading and writing tables, JSON exports and text lines."""
