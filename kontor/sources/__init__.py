"""Readers of landed data: table schemas and JSON body schemas."""

from kontor.sources.landed import LANDED_SCHEMAS, read_landed, read_landed_stream

__all__ = ["LANDED_SCHEMAS", "read_landed", "read_landed_stream"]
