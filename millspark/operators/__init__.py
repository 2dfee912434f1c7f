"""Generic DataFrame operators with no coil- or sensor-specific logic."""
