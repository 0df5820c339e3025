SELECT payment_type,
       MAP {1: 'Credit card', 2: 'Cash', 3: 'No charge', 4: 'Dispute', 5: 'Unknown',
            6: 'Voided trip'}[payment_type] AS payment_type_description,
       pickup_datetime, vendorid, service_type
FROM ${meter_records}
