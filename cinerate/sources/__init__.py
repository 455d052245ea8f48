"""Readers for the platform's tables, text files and deliveries."""
