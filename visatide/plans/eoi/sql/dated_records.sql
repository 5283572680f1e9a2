-- The EOI records with a valid month, and that month's first day.
SELECT *, try_strptime(as_at_month, '%m/%Y')::DATE AS period
FROM eoi_records
WHERE regexp_full_match(as_at_month, '(0[1-9]|1[0-2])/[0-9]{4}')
