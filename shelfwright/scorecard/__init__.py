"""Stock beside sales: the retail score card, days of supply and their summaries."""
