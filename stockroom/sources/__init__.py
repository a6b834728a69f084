"""Readers for raw deliveries and the warehouse's own tables."""
