"""Tokenise text and pack token ids into training sequences."""
