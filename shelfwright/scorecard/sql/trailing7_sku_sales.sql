-- uses: score_card
SELECT DISTINCT date, msa, variant_id, last_7_days_sku_sales FROM score_card
