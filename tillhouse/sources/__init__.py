"""Data sources and storage: feeds, landing files, the archive and persisted tables."""
