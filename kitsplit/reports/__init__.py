"""Read-only sales reports. Sales are aggregated per variant before joining to the catalogue."""
