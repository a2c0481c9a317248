"""Statistical models trained on warehouse and campaign data."""
