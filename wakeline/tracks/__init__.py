"""Per-vessel analysis: fixes, tracks, stops, resampling and simplification."""
