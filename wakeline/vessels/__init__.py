"""Vessel registry, identity resolution, search and fleet activity."""
