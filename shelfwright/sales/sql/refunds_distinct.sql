SELECT line_item_id AS line_id, quantity AS refund_quantity FROM refund_lines GROUP BY ALL
