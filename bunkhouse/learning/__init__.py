"""Models trained on store data: payment risk, repair duration, room prices, fault clusters and demand forecasts."""
