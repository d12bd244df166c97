"""Jobs that modify warehouse tables. Each job commits atomically."""
