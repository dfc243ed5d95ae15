"""Jobs that score nights against reference ranges and summarise those ranges."""
