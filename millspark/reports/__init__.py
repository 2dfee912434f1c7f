"""Reports on coil production, material flow and product quality."""
