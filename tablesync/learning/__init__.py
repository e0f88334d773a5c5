"""Models trained on past loads to help evaluate new ones."""
