"""Column-level building blocks: masks, tokens, gateway fields, routes, similarity."""
