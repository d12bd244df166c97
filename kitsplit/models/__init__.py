"""Statistical models fitted to sales and catalogue data."""
