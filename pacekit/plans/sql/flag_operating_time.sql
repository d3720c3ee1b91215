-- Every agreement row with whether it was issued Monday-Friday, 08:00 to before 19:30.
SELECT agreement_id, installment, issued_at,
       isodow(issued_at) <= 5 AND hour(issued_at) + minute(issued_at) / 60.0 >= 8.0
                              AND hour(issued_at) + minute(issued_at) / 60.0 < 19.5 AS operating
FROM agreements
