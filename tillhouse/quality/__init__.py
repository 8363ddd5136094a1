"""Data quality checks for source feeds and the lake tables derived from them."""
