"""Multi-vessel analysis: density maps, encounters, route similarity and shipping lanes."""
