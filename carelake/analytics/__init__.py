"""Reports on billing, customers, physicians and app activity."""
