"""Structured Streaming jobs for the warehouse.

Each job returns a ``DataStreamWriter`` with its sink and checkpoint configured, and leaves the trigger to the
caller. No job uses a watermark, so late data is never dropped and results do not depend on arrival order or
micro-batch boundaries. Jobs resume after a stop without losing or duplicating rows.
"""
