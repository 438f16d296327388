"""Jobs that load the operational store and maintain the warehouse."""
