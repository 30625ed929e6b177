"""Readers and writers for declared tables, flat files, archives, databases, stores and outbound delivery."""
