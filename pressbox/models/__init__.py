"""Machine learning and similarity models for players and games, fitted with MLlib on full tables."""
