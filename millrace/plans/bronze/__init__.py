"""Bronze layer: watermark-based incremental staging of source rows."""
