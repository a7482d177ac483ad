"""Daily stock levels, stock movements and stockouts derived from the raw stock feed."""
