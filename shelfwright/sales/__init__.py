"""Net sales, store traffic, rankings and market basket analysis from orders, order lines and refunds."""
