"""Title matching and entity resolution."""
