"""Rider segments, weather models and forecasts."""
