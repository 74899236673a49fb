"""Jobs over a live feed of lines."""
