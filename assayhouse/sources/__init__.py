"""Readers and writers: input tables, landed files, stored tables, exports and the catalog."""
