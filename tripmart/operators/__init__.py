"""DataFrame -> DataFrame operators of the warehouse, reports, checks and forecasts."""
