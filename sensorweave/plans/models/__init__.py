"""Models trained on readings and their context data."""
