"""A Spark data warehouse that turns raw JSON social interaction events into reports, analytics and models."""
