"""Text models that generate recommendations."""
