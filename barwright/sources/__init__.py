"""Readers and writers for landing folders, tables, archives, exports and databases."""
