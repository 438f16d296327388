"""Standard reports on the store and warehouse, and views for BI clients."""
