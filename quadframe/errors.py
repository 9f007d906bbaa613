"""Errors raised by the quad store."""


class QuadStoreError(ValueError):
    """A request the store cannot serve, raised before any data is read."""
