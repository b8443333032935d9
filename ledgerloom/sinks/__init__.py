"""Sinks: result tables, keyed tables with merge, graph stores."""
