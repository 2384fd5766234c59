"""End-to-end flows and the named jobs built from them."""
