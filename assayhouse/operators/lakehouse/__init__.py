"""Curation of landed files into Bronze, Silver and Gold, and resolution of pinned snapshots."""
