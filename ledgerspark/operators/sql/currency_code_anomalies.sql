SELECT currency_rk, data_actual_date, 'bad_currency_code' AS issue, currency_code, code_iso_char
FROM currency_ref WHERE NOT coalesce(regexp_full_match(currency_code, '[0-9]{3}'), false)
UNION ALL
SELECT currency_rk, data_actual_date, 'bad_iso_char', currency_code, code_iso_char
FROM currency_ref WHERE NOT coalesce(regexp_full_match(code_iso_char, '[A-Z]{3}'), false)
