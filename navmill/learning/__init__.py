"""Machine learning models trained on prices and scheme names."""
