"""Analytics on the interaction graph formed by users reacting to each other's posts."""
