"""Operators that turn raw documents and web captures into training data."""
