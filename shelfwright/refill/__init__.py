"""Store replenishment needs, warehouse supply and stock allocation."""
