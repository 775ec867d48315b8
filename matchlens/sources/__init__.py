"""Data sources and storage: input files, topics and catalog tables."""
