"""Operators that turn raw text into training data: de-duplication, filtering, masking, packing."""
