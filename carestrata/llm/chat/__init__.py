"""Convert chat records in any format to training text with a loss mask."""
