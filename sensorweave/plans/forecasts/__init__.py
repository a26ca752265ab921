"""Forecast document ingestion and forecast evaluation."""
