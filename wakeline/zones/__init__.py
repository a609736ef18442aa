"""Geospatial analysis of vessel tracks: zones, ports, anchorages and area searches."""
