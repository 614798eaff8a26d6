"""Spatial analyses that relate stations to nearby stations and locations."""
