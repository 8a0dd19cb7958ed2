"""Statistical models that complement the fixed rules."""
