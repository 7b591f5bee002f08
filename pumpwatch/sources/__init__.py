"""Readers and writers for landed files, registry downloads, seeds and lake tables."""
