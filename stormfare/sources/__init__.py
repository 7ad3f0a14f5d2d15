"""Reading topics and tables, and writing the layer tables."""
