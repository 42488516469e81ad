"""DataFrame transformations for each step of order fulfilment."""
