"""Readers for the landed downloads and the quote source built on them."""
