"""Statistical models of the market: seller ratings, fare forecasts and route clustering."""
