"""Product catalog: the variants listed in each market, with their categories and bin counts."""
