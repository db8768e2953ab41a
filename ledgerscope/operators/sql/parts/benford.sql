round(10000 * log10(1 + 1 / {{}}))::INT
