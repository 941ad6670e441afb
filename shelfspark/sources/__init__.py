"""Readers for the store's tables and the stored stock-feed responses."""
