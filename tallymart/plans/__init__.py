"""Batch pipeline from source tables through the raw and staging layers to the star schema."""
