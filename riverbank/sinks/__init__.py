"""Writers for layer tables and the raw zone."""
