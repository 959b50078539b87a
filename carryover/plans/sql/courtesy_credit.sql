-- uses: customers
SELECT src_row, promo_credit, promo_hours, courtesy FROM customers
