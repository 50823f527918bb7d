"""The SILVER entities and the GOLD tables built from them."""
