"""Find listings that describe the same business, and merge them."""
