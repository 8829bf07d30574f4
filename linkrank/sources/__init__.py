"""Readers that turn raw inputs into :class:`linkrank.graph.Graph` objects."""
