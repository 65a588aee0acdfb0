"""Readers of the landed tables, with declared schemas."""

from drawlake.sources.tables import read_draw_pages, read_draw_records, read_tickets

__all__ = ["read_draw_records", "read_draw_pages", "read_tickets"]
