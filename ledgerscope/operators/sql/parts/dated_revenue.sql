SELECT * REPLACE ({{strict_date:invoice_date}} AS invoice_date,
                  {{strict_date:due_date}} AS due_date,
                  {{strict_date:paid_date_local}} AS paid_date_local)
FROM revenue_results
