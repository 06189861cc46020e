SELECT payment_date, payment_method,
    sum(if(payment_status = 'paid', payment_amount, 0)) AS payments_collected,
    sum(if(payment_status = 'refunded', payment_amount, 0)) AS refund_amount,
    count(*) AS payment_count
FROM payment_winners
WHERE payment_status IN ('paid', 'refunded')
GROUP BY ALL
