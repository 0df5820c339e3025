SELECT service_type, pickup_borough, pickup_month,
       count(*) FILTER (payment_type = 1) AS credit_card,
       count(*) FILTER (payment_type = 2) AS cash,
       count(*) FILTER (payment_type = 3) AS no_charge,
       count(*) FILTER (payment_type = 4) AS dispute,
       count(*) FILTER (payment_type = 5) AS unknown_payment,
       count(*) FILTER (payment_type = 6) AS voided_trip,
       count(*) FILTER (payment_type_description IS NULL) AS undecoded,
       sum(tip_amount) FILTER (tipped) / sum(fare_amount) FILTER (tipped) AS card_tip_rate
FROM (SELECT *, payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL AS tipped
      FROM ${dated_trips})
GROUP BY ALL
