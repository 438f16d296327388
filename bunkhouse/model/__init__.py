"""Schema definitions for the feeds, the operational store and the warehouse. Nothing here runs on Spark."""
