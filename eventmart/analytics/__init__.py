"""Analytics for time series, audience, user journeys, content, regions and abuse detection."""
